"""Learning and forecasting jobs over the session batches, on Spark ML.

Features are built with DataFrame aggregations; the estimators (logistic
regression, k-means) train with Spark's distributed tree aggregations, so
neither the rows nor the per-visitor features pass through the driver.
Train and held-out rows are split by a hash of the row key, which keeps the
split the same on every run and every cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.functions.draws import key_hash, key_text
from sessionlake.functions.values import seconds_between, utc_date
from sessionlake.sources.tables import read_table

CATEGORICAL = ["device", "traffic_source", "name_link"]


def session_features(batches: DataFrame) -> DataFrame:
    """One row per distinct batch row with model inputs and the label."""
    rows = batches.distinct()
    length = seconds_between(F.col("session_start"), F.col("session_end"))
    return rows.select(
        "batch_id", "row_no",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(length, F.lit(0.0)), F.lit(0.0))).alias("log_seconds"),
        (F.col("action_type") == "calculation").cast("double").alias("label"),
        (F.pmod(key_hash("split", key_text(F.col("batch_id"), F.col("row_no"))), F.lit(10)) < 2).alias("held_out"),
    ).where(F.col("label").isNotNull())


def propensity_pipeline(slots: int = 1 << 14) -> Pipeline:
    """Logistic regression on the visit's length and its texts, hashed into ``slots``."""
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="texts", numFeatures=slots)
    assembler = VectorAssembler(inputCols=["texts", "log_seconds"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[hasher, assembler, model])


def calculation_propensity(batches: DataFrame) -> DataFrame:
    """Train on 80% of rows; return the held-out rows with their predicted
    probability of a price calculation."""
    feats = session_features(batches)
    model = propensity_pipeline().fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats.where(F.col("held_out")))
    return scored.select(
        "batch_id", "row_no", *CATEGORICAL, F.expm1("log_seconds").alias("visit_seconds"), "label",
        vector_to_array("probability")[1].alias("probability"))


def holdout_auc(scored: DataFrame) -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored)


# ------------------------------------------------------------- segments

def _signed_log(col):
    """log1p of the magnitude with the sign kept; defined for negative prices."""
    return F.signum(col) * F.log1p(F.abs(col))


def visitor_profiles(batches: DataFrame, dimensions: int = 48) -> DataFrame:
    """Per visitor: how their sessions spread over devices, channels and
    products, their session count and mean quoted price.

    Every device, channel and product value is hashed into one of
    ``dimensions`` slots (the hashing trick), so all values count, nothing is
    collected to the driver, and the vector size does not grow with dirty
    or new values.  Slot ``i`` holds the share of the visitor's session
    features that hash to it.
    """
    rows = batches.where(F.col("user_id").isNotNull()).distinct()
    feats = rows.select("user_id", F.explode(F.array(
        F.concat(F.lit("device="), F.coalesce("device", F.lit("(none)"))),
        F.concat(F.lit("channel="), F.coalesce("traffic_source", F.lit("(none)"))),
        F.concat(F.lit("product="), F.coalesce("name_link", F.lit("(none)"))),
    )).alias("feature")).withColumn("slot", F.pmod(F.xxhash64("feature"), F.lit(dimensions)))
    slots = feats.groupBy("user_id").agg(
        *[F.count(F.when(F.col("slot") == i, True)).alias(f"f{i}") for i in range(dimensions)])
    totals = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("purchase_amount").cast("double")).alias("avg_price"))
    j = totals.join(slots, "user_id")
    # Three features per session, so shares of a visitor's features sum to 1.
    shares = [F.col(f"f{i}") / (3 * F.col("sessions")) for i in range(dimensions)]
    return j.select(
        "user_id", "sessions", "avg_price",
        array_to_vector(F.array(*shares, F.log1p("sessions"), _signed_log(F.coalesce("avg_price", F.lit(0.0))))
                        ).alias("raw"))


def user_segments(batches: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means segments of standardised visitor profiles."""
    profile = visitor_profiles(batches)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(profile)
    data = scaled.transform(profile)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30).fit(data)
    return model.transform(data).select("user_id", F.col("segment").cast("int").alias("segment"),
                                        "sessions", "avg_price")


# -------------------------------------------------------------- forecast

def daily_device_counts(batches: DataFrame) -> DataFrame:
    rows = batches.where(F.col("session_start").isNotNull()).distinct()
    return rows.groupBy("device", utc_date(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"))


def daily_volume_forecast(batches: DataFrame, horizon: int = 7, start=None) -> DataFrame:
    """Sessions per device for ``horizon`` days from ``start``.

    The default start is the day after the newest one; all days before it are
    history.  A day's forecast is the device's mean count on that weekday, times
    its last seven days' volume over its mean weekly volume, so a device that
    has fallen silent is forecast at 0.  All steps work on (device, day) counts.
    """
    counts = daily_device_counts(batches)
    start = (counts.select(F.date_add(F.max("day"), 1)).scalar() if start is None
             else F.lit(str(start)).cast("date"))
    hist = counts.where(F.col("day") < start)
    first = hist.select(F.min("day")).scalar()
    weeks = F.datediff(start, first) / F.lit(7.0)
    # How often the history has each weekday, quiet days included.
    calendar = (batches.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_sub(start, 1))).alias("day"))
                .groupBy(F.dayofweek("day").alias("dow")).agg(F.count(F.lit(1)).alias("times")))
    by_dow = (hist.groupBy("device", F.dayofweek("day").alias("dow")).agg(F.sum("sessions").alias("_all"))
              .join(calendar, "dow").select("device", "dow", (F.col("_all") / F.col("times")).alias("dow_mean")))
    level = hist.groupBy("device").agg(
        F.coalesce(F.sum(F.when(F.col("day") >= F.date_sub(start, 7), F.col("sessions"))), F.lit(0)).alias("_recent"),
        F.sum("sessions").alias("_total"))
    # A history of less than a week is its own recent volume.
    scale = F.col("_recent") / (F.col("_total") / F.greatest(weeks, F.lit(1.0)))
    future = level.select("device", scale.alias("_scale"),
                          F.explode(F.sequence(start, F.date_add(start, horizon - 1))).alias("day"))
    out = (future.join(by_dow, (future.device.eqNullSafe(by_dow.device)) & (F.dayofweek(future.day) == by_dow.dow),
                       "left")
           .select(future.device, future.day,
                   (F.coalesce("dow_mean", F.lit(0.0)) * F.col("_scale")).alias("forecast_sessions")))
    return out.select("device", "day", F.round("forecast_sessions", 2).alias("forecast_sessions"))


# ------------------------------------------------------------------ jobs

def calculation_propensity_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sessions with their predicted probability of a calculation."""
    return calculation_propensity(read_table(spark, data_dir, "session_batches"))


def user_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A segment for every visitor, from k-means over visitor profiles."""
    return user_segments(read_table(spark, data_dir, "session_batches"))


def daily_volume_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per device for the next seven days."""
    return daily_volume_forecast(read_table(spark, data_dir, "session_batches"))
