"""Tier-upgrade propensity: score free users by how likely they are to move to a paid
tier within two weeks of a cut-off, from listening and history before the cut-off.

Features are per-user aggregates computed with Spark (partial aggregation, so the
heaviest account costs no more than others); the model is Spark ML logistic regression
(features standardised inside the fit) trained on a hash-chosen half of the population.
Scoring applies the fitted intercept and coefficients as a column expression, so it runs
in whole-stage codegen with no Python or vector UDF.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import workspace
from tidemark.functions.time import utc_date
from tidemark.jobs import play_lines
from tidemark.jobs.users import history
from tidemark.plans import plays

CUTOFF = "2026-03-15T00:00:00Z"
HORIZON_END = "2026-03-29T00:00:00Z"
FEATURES = (
    "plays",
    "ms_total",
    "ms_avg",
    "tracks",
    "active_days",
    "plays_last_7d",
    "zero_plays",
    "tenure_days",
    "versions_before",
    "was_paid_before",
)


def training_frame(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, horizon_end: str = HORIZON_END) -> DataFrame:
    """Population (free just before the cut-off) with features and the label."""
    t0 = F.lit(cutoff).cast("timestamp")
    t1 = F.lit(horizon_end).cast("timestamp")
    dim = history(spark, tables_dir, "tier_upgrade_propensity")
    before = dim.where(F.col("valid_from") < t0)
    at_cut = before.where(F.col("valid_to").isNull() | (F.col("valid_to") >= t0))
    population = at_cut.where(F.col("plan_tier") == "free").select(
        "user_id", F.col("created_at").alias("__created")
    ).dropDuplicates(["user_id"])
    label = (
        dim.where((F.col("plan_tier") != "free") & (F.col("valid_from") >= t0) & (F.col("valid_from") < t1))
        .select("user_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    hist = before.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("versions_before"),
        F.max((F.col("plan_tier") != "free").cast("int")).cast("double").alias("was_paid_before"),
    )
    clean = plays.clean_plays(play_lines(spark, tables_dir)).where(F.col("created_at") < t0)
    recent = F.col("played_at") >= t0 - F.expr("interval 7 days")
    listen = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("ms_played").cast("double").alias("ms_total"),
        F.avg("ms_played").alias("ms_avg"),
        F.count_distinct("content_id").alias("tracks"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_if(recent).alias("plays_last_7d"),
        F.count_if(F.col("ms_played") == 0).alias("zero_plays"),
    )
    df = (
        population.join(listen, "user_id", "left")
        .join(hist, "user_id", "left")
        .join(label, "user_id", "left")
        .withColumn("tenure_days", F.datediff(utc_date(t0), utc_date(F.col("__created"))).cast("double"))
    )
    fill = {c: 0.0 for c in FEATURES}
    return df.fillna(fill).fillna({"label": 0.0}).select(
        "user_id", *[F.col(c).cast("double") for c in FEATURES], "label"
    )


def in_training_half(seed: int = 7):
    return (F.abs(F.xxhash64(F.lit(seed), F.col("user_id"))) % 2) == 0


def fit_weights(train: DataFrame) -> tuple[float, list[float]]:
    """Intercept and per-feature coefficients (original feature scale) of a logistic
    regression fitted on ``train``."""
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.05, maxIter=50, standardization=True
    ).fit(assembled)
    return float(model.intercept), [float(w) for w in model.coefficients.toArray()]


def score_column(intercept: float, weights: list[float]):
    """Probability of the positive class as a column expression over the features."""
    margin = F.lit(intercept)
    for name, w in zip(FEATURES, weights):
        margin = margin + F.lit(w) * F.col(name)
    return (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("score")


def tier_upgrade_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One score in [0, 1] per free user at the cut-off."""
    data = workspace.stored(training_frame(spark, tables_dir), "tier_upgrade_features")
    intercept, weights = fit_weights(data.where(in_training_half()))
    return data.select("user_id", score_column(intercept, weights))
