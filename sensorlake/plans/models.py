"""Learned and statistical views of the warehouse: index classification, next-hour
forecasts, position profiles and anomaly scores.

Models are trained with Spark ML on the executors; features come from joins and
aggregates over the warehouse table (lags are equi-joins on the exact earlier hour, so
gaps in a series never shift a lag).
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.schemas import KEY, POLLUTANT_COLUMNS
from sensorlake.sources.tables import warehouse_readings

POSITION = ["lat", "lon"]
FORECAST_FROM = "2026-01-01 00:00:00"


def _held_out(day_local) -> F.Column:
    """Readings of the 25th to the 31st of each month are held out for testing."""
    return F.substring(day_local, 9, 2).cast("int") >= 25


def aqi_classifier(spark: SparkSession, data_dir: str, max_depth: int = 6) -> DataFrame:
    """Air-quality index learned from the eight pollutant concentrations (a decision tree,
    which matches how the index is built from per-pollutant thresholds) and predicted
    for the held-out readings."""
    return classified(warehouse_readings(spark, data_dir), max_depth)


def classified(readings: DataFrame, max_depth: int = 6) -> DataFrame:
    """The held-out readings with their index and the one that a tree predicts, learned from the others.

    Readings without an index or with a NULL pollutant take no part. Those with NaN aren't
    learned from; to be predicted, NaN counts as zero, since only high levels raise the index.
    """
    usable = readings.where(" AND ".join(f"{c} IS NOT NULL" for c in ["aqi", *POLLUTANT_COLUMNS]))
    features = VectorAssembler(inputCols=POLLUTANT_COLUMNS, outputCol="features")
    train = features.transform(usable.where(~_held_out(F.col("day_local"))).dropna(subset=POLLUTANT_COLUMNS))
    test = features.transform(usable.where(_held_out(F.col("day_local"))).fillna(0.0, POLLUTANT_COLUMNS))
    model = DecisionTreeClassifier(featuresCol="features", labelCol="aqi", maxDepth=max_depth, maxBins=128, seed=7).fit(train)
    predicted = model.transform(test)
    clipped = F.least(F.lit(5), F.greatest(F.lit(1), F.col("prediction").cast("int")))
    return predicted.select(*KEY, "aqi", clipped.alias("predicted_aqi"))


def _shift(df: DataFrame, hours: int, name: str) -> DataFrame:
    """The level known at the same position's reading exactly ``hours`` earlier, as column ``name``."""
    return df.select(
        *POSITION,
        F.timestamp_add("HOUR", F.lit(hours), F.col("ts_local")).alias("ts_local"),
        F.col("known").alias(name),
    )


def pm25_next_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour fine-particle forecast per position from its own history: a linear model
    on the last two hours and the position's mean level, fitted on readings before the
    forecast period and applied to every reading in it whose previous hour is known."""
    return forecasts(warehouse_readings(spark, data_dir))


def forecasts(readings: DataFrame) -> DataFrame:
    """The actual and the forecast level of every reading from 2026 on that follows another by an hour.

    A reading of NaN is forecast like any other, but says nothing itself: the last level known
    before it stands in for it, and zero if there was none.
    """
    w = readings.select(*KEY, "pm25_ugm3").where(F.col("pm25_ugm3").isNotNull())
    level = F.when(~F.isnan("pm25_ugm3"), F.col("pm25_ugm3"))
    w = w.withColumn("known", F.last(level, ignorenulls=True).over(Window.partitionBy(*POSITION).orderBy("ts_local")))
    w = w.withColumn("known", F.coalesce("known", F.lit(0.0)))
    cutoff = F.lit(FORECAST_FROM).cast("timestamp_ntz")
    level = w.where(F.col("ts_local") < cutoff).groupBy(*POSITION).agg(F.avg(level).alias("pos_mean"))
    rows = (
        w.join(_shift(w, 1, "lag1"), KEY, "inner")
        .join(_shift(w, 2, "lag2"), KEY, "left")
        .join(level, POSITION, "left")
        .withColumn("lag2", F.coalesce("lag2", "lag1"))
        .withColumn("pos_mean", F.coalesce("pos_mean", "lag1"))
    )
    features = VectorAssembler(inputCols=["lag1", "lag2", "pos_mean"], outputCol="features")
    train = features.transform(rows.where((F.col("ts_local") < cutoff) & ~F.isnan("pm25_ugm3")))
    model = LinearRegression(featuresCol="features", labelCol="pm25_ugm3", loss="huber", regParam=0.0, maxIter=50).fit(train)
    targets = features.transform(rows.where(F.col("ts_local") >= cutoff))
    out = model.transform(targets)
    return out.select(
        *POSITION,
        "ts_local",
        F.col("pm25_ugm3").alias("actual"),
        F.greatest(F.lit(0.0), F.col("prediction")).alias("forecast"),
    )


def site_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Positions grouped by their typical pollutant profile: k-means on the standardised
    logarithm of each position's median concentrations."""
    w = warehouse_readings(spark, data_dir)
    profile = w.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.percentile_approx(c, 0.5, 1000).alias(c) for c in POLLUTANT_COLUMNS],
    )
    logged = profile.select(
        *POSITION, "n_rows", *[F.log1p(F.coalesce(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in POLLUTANT_COLUMNS], *POLLUTANT_COLUMNS
    )
    assembled = VectorAssembler(inputCols=[f"log_{c}" for c in POLLUTANT_COLUMNS], outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(featuresCol="features", k=max(1, min(k, n)), seed=7).fit(scaled)
    return model.transform(scaled).select(
        *POSITION, F.col("prediction").cast("int").alias("cluster"), "n_rows", *[F.col(c).alias(f"median_{c}") for c in POLLUTANT_COLUMNS]
    )


def reading_anomalies(spark: SparkSession, data_dir: str, threshold: float = 6.0) -> DataFrame:
    """Per reading and pollutant: a robust z-score against the position's own median and
    median absolute deviation, and the jump from the previous hour scored the same way.
    Readings whose worst score passes ``threshold`` are flagged as likely sensor faults or
    implausible spikes."""
    return anomaly_scores(warehouse_readings(spark, data_dir), threshold)


def anomaly_scores(readings: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Scores for :func:`reading_anomalies`, on the logarithm of the concentrations.

    Concentrations are skewed: high hours are common, and lie far from the median unless
    ratios are compared. A spread below 10 % counts as 10 %, so that a steady series doesn't
    turn small changes into faults."""
    w = readings.select(*KEY, "day_local", *[F.log1p(c).alias(c) for c in POLLUTANT_COLUMNS])
    prev = w.select(
        *POSITION,
        F.timestamp_add("HOUR", F.lit(1), F.col("ts_local")).alias("ts_local"),
        *[F.col(c).alias(f"prev_{c}") for c in POLLUTANT_COLUMNS],
    )
    rows = w.join(prev, KEY, "left")
    for c in POLLUTANT_COLUMNS:
        rows = rows.withColumn(f"jump_{c}", F.col(c) - F.col(f"prev_{c}"))
    med = rows.groupBy(*POSITION).agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(f"med_{c}") for c in POLLUTANT_COLUMNS],
        *[F.percentile_approx(f"jump_{c}", 0.5, 1000).alias(f"jmed_{c}") for c in POLLUTANT_COLUMNS],
    )
    dev = rows.join(med, POSITION)
    mad = dev.groupBy(*POSITION).agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"med_{c}")), 0.5, 1000).alias(f"mad_{c}") for c in POLLUTANT_COLUMNS],
        *[F.percentile_approx(F.abs(F.col(f"jump_{c}") - F.col(f"jmed_{c}")), 0.5, 1000).alias(f"jmad_{c}") for c in POLLUTANT_COLUMNS],
    )
    scored = dev.join(mad, POSITION)

    def z(value, centre, spread):
        return F.abs(value - centre) / F.greatest(1.4826 * spread, F.lit(0.1))

    level = [z(F.col(c), F.col(f"med_{c}"), F.col(f"mad_{c}")) for c in POLLUTANT_COLUMNS]
    jump = [z(F.col(f"jump_{c}"), F.col(f"jmed_{c}"), F.col(f"jmad_{c}")) for c in POLLUTANT_COLUMNS]
    level_score = F.greatest(*[F.coalesce(s, F.lit(0.0)) for s in level])
    jump_score = F.greatest(*[F.coalesce(s, F.lit(0.0)) for s in jump])
    # NULL when the reading has no value at all.
    worst = F.array_max(F.array(*[F.when(s.isNotNull(), F.struct(s.alias("z"), F.lit(c).alias("name"))) for s, c in zip(level, POLLUTANT_COLUMNS)]))["name"]
    out = scored.select(
        *KEY,
        "day_local",
        level_score.alias("level_score"),
        jump_score.alias("jump_score"),
        worst.alias("worst_pollutant"),
    )
    return out.withColumn("anomaly", (F.col("level_score") > threshold) | (F.col("jump_score") > threshold))
