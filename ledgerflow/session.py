"""Session helpers: a tuned local session and a shared scratch area."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "ledgerflow",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE coalesces small shuffle partitions, splits skewed join partitions
    and turns small joins into broadcasts at run time, so the plans need no
    hand-placed hints.  Timestamps are zone-free (TIMESTAMP_NTZ) in the data;
    the session zone is pinned to UTC so nothing shifts them.

    ``shuffle_partitions`` suits a laptop.  On a cluster, start from the
    ledger bytes divided by about 128 MB (the size AQE then coalesces
    toward) so the silver shuffle's partitions fit in executor memory; the
    jobs read the value from the session and set nothing themselves.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    The session's checkpoint folder is used when it has one.  On a cluster
    the setting must name shared storage; it is an error to run without it.
    In local mode an unset value is filled with a fresh folder under the
    system temporary directory, so tests need no setup.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a folder on shared storage")
        root = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared root for one run of one job.

    Jobs that return DataFrames over files they wrote keep those files here;
    the folder is left in place so the lazy result stays readable.
    """
    root = shared_root(spark)
    path = join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def side_by_side(spark: SparkSession, tasks: Iterable[Callable]) -> list:
    """Run functions that do not depend on each other at the same time; their results, in order.

    A job over one table ends with cores that wait for its last tasks; the next
    table's tasks fill them.  All functions have ended when the first failure is raised.
    """
    tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        running = [pool.submit(task) for task in tasks]
    return [task.result() for task in running]


def join(*parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as ``hdfs://`` intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out if "://" in head or head.startswith("/") else os.path.join(*parts)
