"""Learning funding-source categories from item text and amounts.

Lines whose source is missing or unknown still carry an item description
(``<classification> - <name> - <unit>``) and an amount.  A multinomial naive
Bayes model over hashed item words, the ledger and the amount's order of
magnitude predicts the category of the catalog entry.  Training and
prediction are Spark ML stages: word counts are aggregated across the
cluster, and the fitted model (one weight per hashed feature and category)
is small and fixed in size, whatever the data volume.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.encoding import repair_mojibake

NUM_FEATURES = 1 << 16


# Accented Latin letters and their plain forms, for folding spellings together.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def folded_text(c: str) -> F.Column:
    """Lower-case text with mis-encoding repaired, accents removed and spaces collapsed."""
    text = F.coalesce(repair_mojibake(F.col(c)), F.col(c))
    text = F.regexp_replace(F.lower(text), "[\u0300-\u036f]", "")
    text = F.translate(text, ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(text, "\\s+", " "))


def with_tokens(df: DataFrame) -> DataFrame:
    """Tokens describing a line: its whole item, the item's parts, ledger and amount size.

    Items read ``<classification> - <name> - <unit>``.  The whole folded
    item, each part, and the first and last part together are tokens, so
    a seen item votes with its full text and an unseen one still votes
    through its parts.  The folded item and its parts are columns of their
    own, since each is used several times and costly to work out.
    """
    item, parts = F.col("_item"), F.col("_parts")
    df = df.withColumn("_item", folded_text("item")).withColumn(
        "_parts", F.filter(F.split(F.coalesce(item, F.lit("")), "\\s*-\\s*"), lambda w: F.length(w) > 0))
    first, last = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(-1))
    part_tokens = F.transform(parts, lambda p, i: F.concat(F.lit("part"), i.cast("string"), F.lit(":"), p))
    magnitude = F.when(F.col("amount").isNull(), F.lit("amount:none")).otherwise(
        F.concat(F.lit("amount:"), F.when(F.col("amount") < 0, F.lit("-")).otherwise(F.lit("+")),
                 F.floor(F.log10(F.abs(F.col("amount").cast("double")) + F.lit(1.0))).cast("string")))
    singles = F.array_compact(F.array(
        F.concat(F.lit("item:"), item),
        F.concat(F.lit("first:"), first),
        F.concat(F.lit("last:"), last),
        F.concat(F.lit("first+last:"), first, F.lit("|"), last),
        F.concat(F.lit("ledger:"), F.col("ledger")),
        magnitude))
    return df.withColumn("tokens", F.concat(singles, part_tokens)).drop("_item", "_parts")


def category_pipeline(smoothing: float = 0.5) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="error"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                   modelType="multinomial"),
    ])


def fit_categories(training: DataFrame) -> PipelineModel:
    """Fit on rows with ``ledger``, ``item``, ``amount`` and the true ``category``."""
    return category_pipeline().fit(with_tokens(training))


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to rows with ``ledger``, ``item`` and ``amount``."""
    labels = model.stages[0].labels
    scored = model.transform(with_tokens(rows))
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return named.transform(scored).drop("tokens", "features", "rawPrediction", "probability",
                                        "prediction")
