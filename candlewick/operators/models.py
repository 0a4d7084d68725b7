"""Learned calls: next-bar direction from price features, and desk-view labels from note text.

Both use Spark ML, so features are built and models are fitted with
distributed jobs over the whole tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import finite_or_null, sign_direction
from candlewick.functions.text import CYCLE_LABELS

DIRECTION_FEATURES = ("f_return", "f_rel_std", "f_dev", "f_prev_dev", "f_prev_return")


def direction_features(sig: DataFrame) -> DataFrame:
    """Scale-free features of a prepared row and its predecessor, plus the next move as ``actual``.

    ``sig`` is a signal frame built with one row of look-ahead
    (``next_returns``); only ``actual`` uses it.  Non-finite values become 0.
    """
    def clean(c):
        return F.coalesce(finite_or_null(c), F.lit(0.0))

    mean, close = F.col("rolling_mean"), F.col("close")
    return (
        sig.withColumn("f_return", clean(F.col("returns")))
        .withColumn("f_rel_std", clean(F.try_divide(F.col("rolling_std"), mean)))
        .withColumn("f_dev", clean(F.try_divide(close, mean) - 1))
        .withColumn("f_prev_dev", clean(F.try_divide(F.col("prev_close"), mean) - 1))
        .withColumn("f_prev_return", clean(F.try_divide(close, F.col("prev_close")) - 1))
        .withColumn("actual", sign_direction(F.col("next_returns")))
    )


def fit_direction(train: DataFrame):
    """Multinomial logistic regression of ``actual`` on the direction features."""
    return Pipeline(stages=[
        StringIndexer(inputCol="actual", outputCol="_y", handleInvalid="keep"),
        VectorAssembler(inputCols=list(DIRECTION_FEATURES), outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="_y", predictionCol="_p", family="multinomial",
                           maxIter=50, regParam=0.01, standardization=True),
    ]).fit(train)


def predict_direction(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    out = model.transform(rows)
    return IndexToString(inputCol="_p", outputCol="predicted", labels=labels).transform(out)


def has_text(c) -> F.Column:
    """Text holding at least one non-space character."""
    return c.isNotNull() & c.rlike(r"(?U)\S")


def is_standard_label(c) -> F.Column:
    return c.isin(*CYCLE_LABELS)


def fit_note_labels(train: DataFrame, features: int = 1 << 16):
    """TF-IDF of word tokens and a multinomial logistic regression over the five labels."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="_y"),
        RegexTokenizer(inputCol="text", outputCol="_tok", pattern=r"(?U)[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=features, binary=False),
        IDF(inputCol="_tf", outputCol="_x", minDocFreq=2),
        LogisticRegression(featuresCol="_x", labelCol="_y", predictionCol="_p", family="multinomial",
                           maxIter=40, regParam=0.02),
    ]).fit(train)


def predict_note_labels(model, notes: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    out = model.transform(notes)
    return IndexToString(inputCol="_p", outputCol="predicted_label", labels=labels).transform(out)
