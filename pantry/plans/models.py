"""Learning jobs: claim completion model, daily demand forecast, receiver segments.

Features are built with DataFrame aggregates and joins (claims are
rolled up per listing or per receiver before they meet other tables);
training and scoring use Spark ML, which fits on partitioned data
without collecting it. Features are written to the shared checkpoint
folder once; fitting and scoring both read them from there. Fitting keeps
the rows of each task as vectors, so they are written in small files.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantry.schemas import CANCELLED, COMPLETED, FOOD_TYPES, MEAL_TYPES, PENDING, PROVIDER_TYPES, RECEIVER_TYPES
from pantry.session import new_work_dir
from pantry.sources.files import ROWS_PER_SMALL_FILE, write_table
from pantry.sources.tables import Tables


def _stored_features(features: DataFrame, folder: str) -> DataFrame:
    return write_table(features, folder, rows_per_file=ROWS_PER_SMALL_FILE)


# ---------------------------------------------------------------- completion model

CATEGORICAL = ["food_type", "meal_type", "provider_type", "provider_kind", "receiver_kind", "same_city"]
NUMERIC = ["quantity", "claim_hour", "days_to_expiry"]
MISSING = [f"{c}_missing" for c in NUMERIC]
PLACEHOLDER_DATES = ("1900-01-01", "2099-12-31")  # stand for "no expiry date known"


def claim_features(t: Tables) -> DataFrame:
    """One row per distinct claim with listing, provider and receiver attributes.

    Categories outside the form lists are one level, "(other)", so the number
    of features doesn't grow with the spellings in the data. A missing number
    is 0 with a flag of its own.
    """
    listings = t.food_listings.select(
        "food_id", "quantity", "expiry_date", "provider_id", "provider_type", "location", "food_type", "meal_type"
    )
    providers = t.providers.select("provider_id", F.col("type").alias("provider_kind"))
    receivers = t.receivers.select(
        "receiver_id", F.col("type").alias("receiver_kind"), F.col("city").alias("receiver_city")
    )
    claims = t.claims_once("food_id", "receiver_id", "status", "timestamp")
    listings = listings.join(providers, on="provider_id", how="left")  # before the claims, which are many more
    joined = claims.join(listings, on="food_id", how="left").join(receivers, on="receiver_id", how="left")
    lists = {"food_type": FOOD_TYPES, "meal_type": MEAL_TYPES, "provider_type": PROVIDER_TYPES,
             "provider_kind": PROVIDER_TYPES, "receiver_kind": RECEIVER_TYPES}
    text = [
        F.when(F.col(c).isNull(), "(missing)").when(F.col(c).isin(*allowed), F.col(c)).otherwise("(other)").alias(c)
        for c, allowed in lists.items()
    ]
    expiry = F.when(~F.col("expiry_date").cast("string").isin(*PLACEHOLDER_DATES), F.col("expiry_date"))
    numbers = {"quantity": F.col("quantity"), "claim_hour": F.hour("timestamp"),
               "days_to_expiry": F.datediff(expiry, F.to_date("timestamp"))}
    return joined.select(
        "claim_id",
        "status",
        *text,
        F.when(F.col("location") == F.col("receiver_city"), "yes").otherwise("no").alias("same_city"),
        *[F.coalesce(number, F.lit(0)).cast("double").alias(c) for c, number in numbers.items()],
        *[number.isNull().cast("double").alias(f"{c}_missing") for c, number in numbers.items()],
    )


def completion_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC + MISSING, outputCol="features")
    # LogisticRegression standardises internally, so no separate scaling pass is needed.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def labelled(features: DataFrame) -> DataFrame:
    """Claims with a final outcome: Completed = 1, Cancelled = 0."""
    return features.where(F.col("status").isin(COMPLETED, CANCELLED)).withColumn(
        "label", (F.col("status") == COMPLETED).cast("double")
    )


def fit_completion_model(features: DataFrame) -> PipelineModel:
    return completion_pipeline().fit(labelled(features))


def holdout_auc(features: DataFrame, seed: int = 7) -> float:
    """Area under ROC on a 20 % hold-out of the decided claims."""
    train, test = labelled(features).randomSplit([0.8, 0.2], seed=seed)
    model = completion_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def claim_completion_model(spark: SparkSession, path: str) -> DataFrame:
    """Train on decided claims, score the open ones.

    Returns one row per Pending claim: claim_id and the predicted
    probability that it will be completed.
    """
    features = _stored_features(claim_features(Tables(spark, path)), new_work_dir(spark, "claim-features"))
    model = fit_completion_model(features)
    scored = model.transform(features.where(F.col("status") == PENDING))
    return scored.select("claim_id", vector_to_array(F.col("probability"))[1].alias("completion_probability"))


# ---------------------------------------------------------------- daily forecast

HORIZON_DAYS = 28


def city_daily_claims(t: Tables) -> DataFrame:
    """(city, day, n): distinct claims per receiver city and day.

    Claims are counted per (receiver_id, day) first, so the hot receiver is
    one row per day when cities are attached.
    """
    per_receiver_day = (
        t.claims_once("receiver_id", "timestamp")
        .where(F.col("receiver_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("receiver_id", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_receiver_day.join(t.receivers.select("receiver_id", "city"), on="receiver_id", how="inner")
        .where(F.col("city").isNotNull())
        .groupBy("city", "day")
        .agg(F.sum("n").alias("n"))
    )


def _forecast_after(daily: DataFrame, cutoff, horizon_days: int, history_weeks: int | None = None) -> DataFrame:
    """(city, forecast_date, forecast): weekday means up to ``cutoff``, for the days after it.

    A mean is taken over all days of that weekday since the first claim of
    any city, or over the last ``history_weeks`` weeks.
    """
    recent = daily.where(F.col("day") <= cutoff)
    if history_weeks is not None:
        recent = recent.where(F.col("day") > F.date_sub(cutoff, 7 * history_weeks))
    since = recent.agg(F.min("day").alias("first")).where("first is not null")
    days = since.select(F.explode(F.sequence("first", cutoff)).alias("day")).groupBy(F.dayofweek("day").alias("weekday")).agg(F.count("*").alias("days"))
    by_weekday = recent.groupBy("city", F.dayofweek("day").alias("weekday")).agg(F.sum("n").alias("n"))
    by_weekday = by_weekday.join(days, "weekday").select("city", "weekday", (F.col("n") / F.col("days")).alias("forecast"))
    cities = daily.where(F.col("day") <= cutoff).select("city").distinct()
    future = cities.select(
        "city",
        F.explode(F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, horizon_days))).alias("forecast_date"),
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    return future.join(by_weekday, on=["city", "weekday"], how="left").select(
        "city", "forecast_date", F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast")
    )


def daily_claims_forecast(
    spark: SparkSession, path: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily claims per receiver city for the days after the last claim day.

    Seasonal mean by weekday: the forecast for a future date is the mean
    daily count on the same weekday over the whole history (days without claims count as 0). Future dates come from
    ``explode(sequence)`` per city, not a cross join.
    """
    daily = city_daily_claims(Tables(spark, path))
    last_day = daily.select(F.max("day")).scalar()
    return _forecast_after(daily, last_day, horizon_days)


def forecast_backtest(
    spark: SparkSession, path: str, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Held-out error of the forecast: hide the last ``holdout_days``, forecast them, compare.

    Returns one row per method: the weekday mean ('weekday_mean') and a
    naive baseline that repeats the same weekday of the last observed
    week ('last_week'), each with the mean absolute error over every
    (city, day) of the hold-out (days without claims count as 0).
    """
    daily = city_daily_claims(Tables(spark, path))
    cutoff = F.date_sub(daily.select(F.max("day")).scalar(), holdout_days)
    seasonal = _forecast_after(daily, cutoff, holdout_days)
    naive = _forecast_after(daily, cutoff, holdout_days, 1)
    actual = daily.select("city", F.col("day").alias("forecast_date"), F.col("n").alias("actual"))

    def error(forecast: DataFrame, method: str) -> DataFrame:
        scored = forecast.join(actual, on=["city", "forecast_date"], how="left").withColumn(
            "actual", F.coalesce(F.col("actual"), F.lit(0))
        )
        return scored.agg(
            F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
            F.count(F.lit(1)).alias("points"),
        ).select(F.lit(method).alias("method"), "mae", "points")

    return error(seasonal, "weekday_mean").unionByName(error(naive, "last_week"))


# ---------------------------------------------------------------- receiver segments

SEGMENTS = 4


def receiver_features(t: Tables) -> DataFrame:
    """Per receiver with claims: volume, timing, meal and food mix, completion rate."""
    per_food = (
        t.claims_once("food_id", "receiver_id", "status", "timestamp")
        .where(F.col("receiver_id").isNotNull())
        .join(t.food_listings.select("food_id", "meal_type", "food_type"), on="food_id", how="left")
    )
    mixes = [
        F.avg((F.col("meal_type") == m).cast("double")).alias(f"meal_{i}") for i, m in enumerate(MEAL_TYPES)
    ] + [F.avg((F.col("food_type") == f).cast("double")).alias(f"food_{i}") for i, f in enumerate(FOOD_TYPES)]
    feats = per_food.groupBy("receiver_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg(F.hour("timestamp").cast("double")).alias("mean_hour"),
        F.avg((F.col("status") == COMPLETED).cast("double")).alias("completion_rate"),
        *mixes,
    )
    cols = [c for c in feats.columns if c not in ("receiver_id", "claims")]
    return feats.join(t.receivers.select("receiver_id"), on="receiver_id", how="left_semi").select(
        "receiver_id",
        "claims",
        F.log1p("claims").alias("log_claims"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols],
    )


def receiver_segments(spark: SparkSession, path: str, k: int = SEGMENTS, seed: int = 11) -> DataFrame:
    """Cluster receivers by claiming behaviour with k-means on standardised features."""
    feats = _stored_features(receiver_features(Tables(spark, path)), new_work_dir(spark, "receiver-features"))
    inputs = [c for c in feats.columns if c not in ("receiver_id", "claims")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=1000, featuresCol="features", predictionCol="segment"),
        ]
    )
    return pipeline.fit(feats).transform(feats).select(
        "receiver_id", F.col("segment").cast("int").alias("segment"), "claims", "completion_rate", "mean_hour"
    )


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Per segment: receivers, total claims and mean behaviour, to name the segments."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("receivers"),
        F.sum("claims").alias("claims"),
        F.avg("claims").alias("mean_claims"),
        F.avg("completion_rate").alias("mean_completion_rate"),
        F.avg("mean_hour").alias("mean_claim_hour"),
    )
