"""Models trained with Spark MLlib or with plain aggregations, over the workload tables.

* PM10 from weather: a linear regression of daily PM10 on the weather and vegetation columns of
  the air-quality store, used to fill in days and stations that report no PM10.
* Station clusters: k-means over each station's mean pollutant and weather profile.
* Next action: a transition model of the activity log, predicting a user's next action from the
  two actions before it and their items.

Training data is assembled with DataFrame operations and fitted by distributed MLlib
estimators; nothing is collected to the driver but fitted coefficients and centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct import tables
from aqueduct.functions.columns import log_time, normalized_action
from aqueduct.schemas import POLLUTANTS

WEATHER_FEATURES = ["wind_speed_u", "wind_speed_v", "dewpoint_temp", "temp", "vegitation_high",
                    "vegitation_low", "soil_temp", "total_precipitation", "relative_humidity"]


# ---- PM10 from weather ----------------------------------------------------------------------

def pm10_training_rows(store: DataFrame) -> DataFrame:
    """Store rows usable for training: those with a non-negative pm10."""
    return store.where(F.col("pm10") >= 0)


def fit_pm10_model(training: DataFrame, reg_param: float = 0.01):
    """A fitted pipeline: features with their mean where missing, then least-squares regression.

    A feature that no training row has is left out. None if no row can train a model.
    """
    present = training.agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in WEATHER_FEATURES]).first()
    features = [c for c in WEATHER_FEATURES if present[c]]
    if not features:
        return None
    filled = [f"{c}_filled" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="pm10", predictionCol="pm10_predicted",
                         regParam=reg_param, elasticNetParam=0.0),
    ]).fit(training)


def pm10_from_weather(store: DataFrame) -> DataFrame:
    """Predicted pm10 for every store row without a pm10 value, including stations that never
    report pm10. The prediction is null if the store has no row to learn from."""
    model = fit_pm10_model(pm10_training_rows(store))
    missing = store.where(F.col("pm10").isNull())
    if model is None:
        return missing.select("station_name", "date", F.lit(None).cast("double").alias("pm10_predicted"))
    return model.transform(missing).select("station_name", "date", "pm10_predicted")


# ---- station clusters -----------------------------------------------------------------------

def station_profiles(store: DataFrame) -> DataFrame:
    """Mean of each pollutant and weather column per named station."""
    columns = POLLUTANTS + WEATHER_FEATURES
    return (store.where(F.col("station_name").isNotNull()).groupBy("station_name")
            .agg(*[F.avg(c).alias(c) for c in columns]))


def station_clusters(store: DataFrame, k: int = 4, seed: int = 7, max_iterations: int = 100,
                     tolerance: float = 1e-6) -> DataFrame:
    """Cluster stations by their standardized mean profile with k-means, iterating until the
    centres move less than ``tolerance``. A mean missing for a station (a pollutant it never
    reports) is imputed with the mean over stations. Returns station_name and cluster.
    With fewer stations than ``k``, each station gets a cluster of its own."""
    profiles = station_profiles(store)
    stations = profiles.count()
    if stations < 2:
        return profiles.select("station_name", F.lit(0).alias("cluster"))
    k = min(k, stations)
    columns = POLLUTANTS + WEATHER_FEATURES
    filled = [f"{c}_filled" for c in columns]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=columns, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed,
               maxIter=max_iterations, tol=tolerance),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("station_name", F.col("cluster").cast("int"))


# ---- next action ----------------------------------------------------------------------------

CONTEXT = ["prev_action", "prev_has_item", "earlier_action", "same_item"]
PRIOR = 20


def action_transitions(logs: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Each timed action of a user that has a previous one, with what came before it: the previous
    action and whether it named an item, the action before that ('' if there is none), and
    whether both were on the same item.

    Rows are ordered within (user, time bucket of ``bucket_seconds``), so a window partition
    holds one user's rows of one minute, however many rows the user has overall. The first two
    rows of a bucket look back over the first and last two rows of all the user's buckets.
    """
    width = bucket_seconds * 1_000_000
    timed = (logs.withColumn("time", log_time("timestamp"))
             .where(F.col("user_id").isNotNull() & F.col("time").isNotNull()
                    & F.col("action").isNotNull())
             .select("user_id", "time", normalized_action("action").alias("action"), "item_id",
                     F.floor(F.unix_micros("time") / width).alias("bucket")))
    bucket = Window.partitionBy("user_id", "bucket")
    order = bucket.orderBy("time", "action", "item_id")
    ranked = timed.select("*", F.row_number().over(order).alias("_pos"), F.count(F.lit(1)).over(bucket).alias("_rows"))
    state = F.struct("action", "item_id")

    def looking_back(rows: DataFrame, window) -> DataFrame:
        return rows.select("*", F.lag(state, 1).over(window).alias("_prev"), F.lag(state, 2).over(window).alias("_earlier"))

    edges = ranked.where((F.col("_pos") <= 2) | (F.col("_pos") > F.col("_rows") - 2))
    firsts = looking_back(edges, Window.partitionBy("user_id").orderBy("bucket", "_pos")).where("_pos <= 2")
    rows = firsts.unionByName(looking_back(ranked, order).where("_pos > 2")).where(F.col("_prev").isNotNull())
    return rows.select("user_id", "time", "action", F.col("_prev.action").alias("prev_action"),
                       F.col("_prev.item_id").isNotNull().alias("prev_has_item"),
                       F.coalesce("_earlier.action", F.lit("")).alias("earlier_action"),
                       F.coalesce(F.col("_prev.item_id") == F.col("_earlier.item_id"), F.lit(False)).alias("same_item"))


def next_action_model(transitions: DataFrame) -> DataFrame:
    """Transition counts and probabilities of the next action in each context (``CONTEXT``);
    ``rank`` 1 is the prediction. A context's probabilities are drawn towards those after its
    previous action, as if ``PRIOR`` more transitions followed them, so that rare contexts don't
    mislead. Rows with only a previous action serve contexts that the model doesn't know."""
    counts = transitions.groupBy(*CONTEXT, "action").agg(F.count(F.lit(1)).alias("transitions"))
    after = Window.partitionBy("prev_action")
    usual = counts.groupBy("prev_action", "action").agg(F.sum("transitions").alias("transitions"))
    usual = usual.withColumn("probability", F.col("transitions") / F.sum("transitions").over(after))
    usual = usual.withColumn("rank", F.row_number().over(after.orderBy(F.desc("probability"), F.asc("action"))))
    # The usual next action may be the likeliest in a context that has not seen it yet.
    totals = counts.groupBy(*CONTEXT).agg(F.sum("transitions").alias("total"))
    unseen = totals.join(usual.where("rank = 1").select("prev_action", "action"), "prev_action")
    counts = counts.unionByName(unseen.select(*CONTEXT, "action", F.lit(0).cast("long").alias("transitions")))
    counts = counts.groupBy(*CONTEXT, "action").agg(F.sum("transitions").alias("transitions")).join(totals, CONTEXT)
    counts = counts.join(usual.select("prev_action", "action", F.col("probability").alias("usual")), ["prev_action", "action"])
    counts = counts.withColumn("probability", (F.col("transitions") + PRIOR * F.col("usual")) / (F.col("total") + PRIOR))
    order = Window.partitionBy(*CONTEXT).orderBy(F.desc("probability"), F.asc("action"))
    known = counts.withColumn("rank", F.row_number().over(order)).drop("total", "usual")
    return known.unionByName(usual, allowMissingColumns=True).select(
        *CONTEXT, F.col("action").alias("next_action"), "transitions", "probability", "rank")


def predict_next_action(model: DataFrame, transitions: DataFrame) -> DataFrame:
    """``transitions`` with ``predicted``: the model's rank-1 next action for its context, or for
    its previous action alone where the model doesn't know the context."""
    best = model.where(F.col("rank") == 1)
    known = best.where(F.col("earlier_action").isNotNull()).select(*CONTEXT, F.col("next_action").alias("_known"))
    fallback = best.where(F.col("earlier_action").isNull()).select("prev_action", F.col("next_action").alias("_fallback"))
    scored = transitions.join(known, CONTEXT, "left").join(fallback, "prev_action", "left")
    return scored.select(*transitions.columns, F.coalesce("_known", "_fallback").alias("predicted"))


# ---- jobs over a folder of tables -----------------------------------------------------------

def run_pm10_from_weather(spark: SparkSession, root: str) -> DataFrame:
    return pm10_from_weather(tables.load(spark, root, tables.AIR_STORE))


def run_station_clusters(spark: SparkSession, root: str) -> DataFrame:
    return station_clusters(tables.load(spark, root, tables.AIR_STORE))


def run_next_action_model(spark: SparkSession, root: str) -> DataFrame:
    return next_action_model(action_transitions(tables.load(spark, root, tables.USER_LOGS)))
