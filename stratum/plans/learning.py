"""Models and scores learned from the cleaned history: groups of co-moving coins, a next-day market
cap forecast, a tier-change classifier and quote anomaly scores.

Models are Spark ML estimators trained on features built with windows over each coin's cleaned
rows (at most one row per coin and day).  Evaluation holds out the latest fifth of the load dates,
so a model is always scored on days after the ones it learned from.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.market_schema import TIER_BOUNDS
from stratum.operators.components import connected_components
from stratum.operators.correlation import correlated_pairs
from stratum.plans.silver import landed_raw, cleaned_from_landed

HOLDOUT_SHARE = 0.2


def _by_coin() -> Window:
    return Window.partitionBy("id").orderBy("ingestion_date")


def coin_groups(silver: DataFrame, min_rows: int = 60, min_common: int = 30, min_corr: float = 0.8) -> DataFrame:
    """Coins linked by strongly correlated daily changes, grouped into connected components."""
    changes = silver.where(F.col("price_change_percentage_24h").isNotNull()).select(
        "id", "ingestion_date", "price_change_percentage_24h"
    )
    series = changes.withColumn("rows", F.count("*").over(Window.partitionBy("id"))).where(F.col("rows") >= min_rows)
    links = correlated_pairs(series, "id", "ingestion_date", "price_change_percentage_24h", min_common, min_corr,
                             block_size=8192, connecting=True)
    comp = connected_components(links, "id_a", "id_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("id"), F.col("component").alias("group_id"), "group_size"
    )


def _holdout_start(df: DataFrame) -> Column:
    """The first load date of the held-out latest fifth of dates, as a literal."""
    dates = df.select("ingestion_date").distinct()
    cut = dates.agg(F.percentile_approx(F.unix_date("ingestion_date"), 1 - HOLDOUT_SHARE, 10_000)).first()[0]
    return F.date_from_unix_date(F.lit(int(cut)))


def _log(c: str) -> Column:
    return F.when(F.col(c) > 0, F.log(F.col(c).cast("double")))


def cap_features(silver: DataFrame) -> DataFrame:
    """Per cleaned row: recent log caps and changes, and the coin's next observed cap."""
    w = _by_coin()
    base = silver.select(
        "id", "ingestion_date", "market_cap", "market_cap_category",
        "price_change_percentage_24h", "price_change_percentage_7d_in_currency",
        "price_change_percentage_30d_in_currency", "volume_to_market_cap_ratio",
        _log("market_cap").alias("log_cap"),
    )
    return base.select(
        "*",
        F.lag("log_cap", 1).over(w).alias("log_cap_1"),
        F.lag("log_cap", 2).over(w).alias("log_cap_2"),
        F.avg("log_cap").over(w.rowsBetween(-6, 0)).alias("log_cap_avg7"),
        F.stddev_samp("price_change_percentage_24h").over(w.rowsBetween(-13, 0)).alias("vol_14"),
        F.lead("market_cap").over(w).alias("next_market_cap"),
        F.lead("ingestion_date").over(w).alias("next_date"),
        F.lead("market_cap_category").over(w).alias("next_category"),
    )


FORECAST_INPUTS = ["d1", "d2", "dev7", "chg24", "chg7", "chg30", "liq"]


def _forecast_frame(silver: DataFrame) -> DataFrame:
    f = cap_features(silver)
    return f.select(
        "id", "ingestion_date", "next_date", "market_cap", "next_market_cap",
        (_log("next_market_cap") - F.col("log_cap")).alias("label"),
        (F.col("log_cap") - F.col("log_cap_1")).alias("d1"),
        (F.col("log_cap_1") - F.col("log_cap_2")).alias("d2"),
        (F.col("log_cap") - F.col("log_cap_avg7")).alias("dev7"),
        F.coalesce(F.col("price_change_percentage_24h") / 100, F.lit(0.0)).alias("chg24"),
        (F.col("price_change_percentage_7d_in_currency") / 100).alias("chg7"),
        (F.col("price_change_percentage_30d_in_currency") / 100).alias("chg30"),
        F.coalesce(F.col("volume_to_market_cap_ratio"), F.lit(0.0)).alias("liq"),
    )


def forecast_market_cap(silver: DataFrame) -> DataFrame:
    """Next observed market cap per coin and date from a linear model of log-cap changes.

    Trained on rows before the held-out dates; every row with a usable history gets a forecast,
    tagged ``train`` or ``test``.
    """
    frame = _forecast_frame(silver).na.drop(subset=["d1", "d2", "dev7"]).where(F.col("market_cap") > 0)
    start = _holdout_start(frame)
    frame = frame.withColumn("split", F.when(F.col("ingestion_date") < start, "train").otherwise("test"))
    features = VectorAssembler(inputCols=FORECAST_INPUTS, outputCol="features", handleInvalid="keep")
    assembled = features.transform(frame.na.fill(0.0, subset=FORECAST_INPUTS))
    # A label is known on the next date, which must lie before the held-out dates too.
    train = assembled.where((F.col("next_date") < start) & F.col("label").isNotNull())
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                             elasticNetParam=0.0).fit(train)
    prediction = linear_score(model.intercept, model.coefficients.toArray(), FORECAST_INPUTS)
    scored = assembled.withColumn("prediction", prediction)
    return scored.select(
        "id", "ingestion_date", "next_date", "market_cap", "next_market_cap",
        (F.col("market_cap").cast("double") * F.exp("prediction")).alias("predicted_next_market_cap"),
        "split",
    )


def linear_score(intercept: float, weights, inputs: list[str]) -> Column:
    """``intercept + Σ weight × input`` as a column expression.

    Fitted weights are a handful of numbers, so scoring runs as plain expressions in the JVM
    rather than through the model object, which would have to be shipped to every task.
    """
    total = F.lit(float(intercept))
    for w, c in zip(weights, inputs):
        total = total + F.lit(float(w)) * F.col(c)
    return total


def _boundary_distance(log10_cap: Column) -> Column:
    """Distance in decades from the log cap to the nearest tier bound."""
    import math

    return F.least(*[F.abs(log10_cap - F.lit(math.log10(b))) for b, _ in TIER_BOUNDS])


CLASSIFIER_INPUTS = ["boundary_distance", "d1", "chg24", "chg7", "chg30", "vol14"]


def tier_change_model(silver: DataFrame) -> DataFrame:
    """Probability that a coin's tier differs on its next observed date, from a logistic model."""
    f = cap_features(silver).where(F.col("next_date").isNotNull())
    log10_cap = F.when(F.col("market_cap") > 0, F.log10(F.col("market_cap").cast("double")))
    frame = f.select(
        "id", "ingestion_date", "next_date", "market_cap_category", "next_category",
        (F.col("next_category") != F.col("market_cap_category")).cast("double").alias("label"),
        F.coalesce(_boundary_distance(log10_cap), F.lit(0.0)).alias("boundary_distance"),
        F.coalesce(F.col("log_cap") - F.col("log_cap_1"), F.lit(0.0)).alias("d1"),
        F.coalesce(F.col("price_change_percentage_24h") / 100, F.lit(0.0)).alias("chg24"),
        F.coalesce(F.col("price_change_percentage_7d_in_currency") / 100, F.lit(0.0)).alias("chg7"),
        F.coalesce(F.col("price_change_percentage_30d_in_currency") / 100, F.lit(0.0)).alias("chg30"),
        F.coalesce(F.col("vol_14") / 100, F.lit(0.0)).alias("vol14"),
    )
    start = _holdout_start(frame)
    frame = frame.withColumn("split", F.when(F.col("ingestion_date") < start, "train").otherwise("test"))
    raw_features = VectorAssembler(inputCols=CLASSIFIER_INPUTS, outputCol="raw_features").transform(frame)
    train = raw_features.where(F.col("next_date") < start)  # labels of later rows lie in the held-out dates
    scaler = StandardScaler(inputCol="raw_features", outputCol="features").fit(train)
    scaled_train = scaler.transform(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(scaled_train)
    # The scaler divides by each feature's deviation; fold that into the weights.
    std = scaler.std.toArray()
    weights = [w / s if s else 0.0 for w, s in zip(model.coefficients.toArray(), std)]
    z = linear_score(model.intercept, weights, CLASSIFIER_INPUTS)
    return frame.select(
        "id", "ingestion_date", "market_cap_category", "next_category",
        F.col("label").cast("boolean").alias("tier_changed"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("change_probability"),
        "split",
    )


def anomaly_scores(raw: DataFrame, silver: DataFrame, days: int = 30) -> DataFrame:
    """How unusual each raw quote is, against the coin's own recent prices and that day's peers.

    own_z: the quote's log price against the mean and deviation of the coin's cleaned log prices
    over the previous ``days`` calendar days (the quote's own day excluded).  peer_z: its 24h change
    against that day's cleaned cross-section.  The score is the larger absolute z.
    """
    w = Window.partitionBy("id").orderBy(F.unix_date("ingestion_date")).rangeBetween(-days, -1)
    lp = _log("current_price")
    history = silver.select(
        "id", "ingestion_date",
        F.avg(lp).over(w).alias("_own_mean"),
        F.stddev_samp(lp).over(w).alias("_own_sd"),
    )
    peers = silver.groupBy("ingestion_date").agg(
        F.avg("price_change_percentage_24h").alias("_peer_mean"),
        F.stddev_samp("price_change_percentage_24h").alias("_peer_sd"),
    )
    scored = raw.join(history, ["id", "ingestion_date"], "left").join(F.broadcast(peers), "ingestion_date", "left")
    own = F.try_divide(lp - F.col("_own_mean"), F.col("_own_sd"))
    peer = F.try_divide(F.col("price_change_percentage_24h") - F.col("_peer_mean"), F.col("_peer_sd"))
    return scored.select(
        "id", "ingestion_ts", "ingestion_date", "source", "current_price", "price_change_percentage_24h",
        own.alias("own_z"), peer.alias("peer_z"),
        F.greatest(F.abs(own), F.abs(peer)).alias("anomaly_score"),
    )


# Entries: each takes a session and the folder of landed tables.


def correlated_coin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of coins with strongly correlated daily changes."""
    from stratum.session import shared_dir

    shared_dir(spark)
    return coin_groups(cleaned_from_landed(spark, data_dir))


def forecast_next_day_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next observed market cap forecasts, with train and held-out rows."""
    return forecast_market_cap(cleaned_from_landed(spark, data_dir))


def tier_change_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier-change probabilities, with train and held-out rows."""
    return tier_change_model(cleaned_from_landed(spark, data_dir))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every raw quote."""
    raw = landed_raw(spark, data_dir)
    return anomaly_scores(raw, cleaned_from_landed(spark, data_dir))

