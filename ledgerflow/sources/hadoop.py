"""Small file-system operations through the Hadoop FileSystem API.

They work on any storage Spark can write to (local disk, HDFS, object
stores), unlike Python's ``os`` module, which only sees the driver's disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    fs = _fs(spark, folder)
    if not fs.exists(_path(spark, folder)):
        return []
    statuses = fs.listStatus(_path(spark, folder))
    return sorted(str(s.getPath().toString()) for s in statuses
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs = _fs(spark, folder)
    if not fs.exists(_path(spark, folder)):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(_path(spark, folder))
                  if s.isDirectory())


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target``, replacing an existing target in one rename.

    A new target is a plain rename.  An existing one is replaced through
    ``FileContext`` with the OVERWRITE option, so a reader sees the old file
    or the new one, never a partial file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = _path(spark, source)
    dst = _path(spark, target)
    fs = dst.getFileSystem(conf)
    if not fs.exists(dst) and fs.rename(src, dst):
        return
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    fc.rename(src, dst, options)
    if not exists(spark, target):
        raise OSError(f"rename of {source} to {target} did not take effect")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    _fs(spark, path).delete(_path(spark, path), True)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file with ``text`` (UTF-8), replacing it if present."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
