"""Conversion propensity model based on a session's channel, device and user profile.

All features are categorical, so sessions are aggregated once per feature combination and the
logistic regression is fitted to the counts. Training iterations never rescan the sessions.
Feature hashing keeps the model size fixed without dropping rare values.
"""

import logging

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count,
    exp,
    inline,
    lit,
    log1p,
    struct,
    to_date,
    unwrap_udt,
    when,
)

from marginlens.functions.numbers import to_double, to_indicator, safe_divide, total
from marginlens.operators.regression import TRAIN_FRACTION, split_by_time
from marginlens.sources import scratch

log = logging.getLogger(__name__)

FEATURES = ("channel", "device", "city_tier", "segment", "is_new_user")

# A value's effect is summed over several buckets, so values that collide in one can still differ.
NUM_HASH_BUCKETS = 1 << 17
HASHES_PER_VALUE = 3

# Prior standard deviation of effects on the log-odds. Shrinks effects of rare values towards 0.
PRIOR_STDDEV = 0.5


def score_sessions(
    outcomes: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return `session_id, split, purchased, score` for each session with a timestamp.

    `outcomes` must contain the `FEATURES` columns. The model is trained on the earliest days
    only, and its log loss is logged for each split.
    """
    sessions = scratch.stage(
        outcomes.dropna(subset=["session_ts"]).select(
            "session_id",
            to_date("session_ts").alias("date"),
            to_indicator(col("order_count") > 0).alias("purchased"),
            *FEATURES,
        )
    )
    days = split_by_time(sessions.select("date").distinct(), train_fraction)
    last_train_day = days.filter("split = 'train'").agg(F.max("date")).first()[0]
    split = (
        when(col("date") <= lit(last_train_day), "train")
        .otherwise("test")
        .alias("split")
    )
    group_counts = scratch.checkpoint(
        sessions.groupBy(split, *FEATURES).agg(
            count("*").alias("sessions"), F.sum("purchased").alias("purchases")
        )
    )
    scored_groups = scratch.stage(with_scores(group_counts))
    log.info("conversion model log loss: %s", dict(log_loss(scored_groups).collect()))
    scores = scored_groups.select(struct("split", *FEATURES).alias("cell"), "score")
    keyed_sessions = sessions.select("*", split).withColumn(
        "cell", struct("split", *FEATURES)
    )
    return keyed_sessions.join(scores, "cell").select(
        "session_id", "split", "purchased", "score"
    )


def with_scores(group_counts: DataFrame) -> DataFrame:
    """Fit an L2-regularized logistic regression to the training counts and add its `score`."""
    is_training = col("split") == "train"
    totals = group_counts.filter(is_training).agg(F.sum("sessions"), F.sum("purchases"))
    session_count, purchase_count = totals.first()
    if not session_count:
        return group_counts.withColumn("score", to_double(lit(None)))
    if purchase_count in (0, session_count):
        return group_counts.withColumn(
            "score", lit((purchase_count + 0.5) / (session_count + 1))
        )

    # concat_ws skips nulls, so a null still yields a token and becomes its own category.
    tokens = [
        concat_ws("=", lit(f"{feature}{hash_index}"), col(feature).cast("string"))
        for feature in FEATURES
        for hash_index in range(HASHES_PER_VALUE)
    ]
    hasher = HashingTF(
        numFeatures=NUM_HASH_BUCKETS, inputCol="tokens", outputCol="features"
    )
    hashed = hasher.transform(group_counts.withColumn("tokens", array(*tokens)))
    unpivot_expr = "stack(2, 1, purchases, 0, sessions - purchases) AS (label, weight)"
    train_df = (
        hashed.filter(is_training)
        .selectExpr("features", unpivot_expr)
        .filter("weight > 0")
    )
    # MLlib adds the penalty to the mean loss, so divide it by the session count.
    reg_param = HASHES_PER_VALUE / (PRIOR_STDDEV**2 * session_count)
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    return _score_hashed_features(hashed.drop("tokens"), estimator.fit(train_df))


def _score_hashed_features(
    hashed: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Replace `features` with `score` by joining hash buckets to the model's coefficients.

    Avoids `model.transform`, which fails to serialize once the SparkSession has observed metrics.
    """
    weights = model.coefficients.toArray()
    vector = unwrap_udt("features")
    nonzero_weights = pa.table(
        {"slot": weights.nonzero()[0], "weight": weights[weights != 0]}
    )
    buckets = inline(arrays_zip(vector["indices"], vector["values"])).alias(
        "slot", "times"
    )
    # Sum as decimals so that identical features produce identical scores.
    effects = (col("weight") * col("times")).cast("decimal(24,18)")
    log_odds = model.intercept + to_double(total(effects))
    return (
        hashed.select("*", buckets)
        .join(hashed.sparkSession.createDataFrame(nonzero_weights), "slot", "left")
        .groupBy(*hashed.drop("features").columns)
        .agg((1 / (1 + exp(-log_odds))).alias("score"))
    )


def log_loss(scored_groups: DataFrame) -> DataFrame:
    """Return the mean log loss per `split`."""
    negatives = col("sessions") - col("purchases")
    score = col("score")
    loss = -F.sum(col("purchases") * F.log(score) + negatives * log1p(-score))
    return scored_groups.groupBy("split").agg(
        safe_divide(loss, F.sum("sessions")).alias("log_loss")
    )
