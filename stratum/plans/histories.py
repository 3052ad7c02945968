"""Daily histories: gaps closed, an index level, volume spikes, and running totals by month and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.columns import exact_sum
from stratum.operators.dedup import top_n_per_group
from stratum.plans.silver import cleaned_from_landed, landed_raw
from stratum.session import stored


def without_gaps(silver: DataFrame, dates: DataFrame) -> DataFrame:
    """Each coin on every one of ``dates`` from its first to its last, with its last known price and cap.

    Each row is repeated for the days up to the coin's next row, so the history needs no join with itself.
    """
    coin = Window.partitionBy("id").orderBy("ingestion_date")
    priced = F.when(F.col("current_price").isNotNull(), F.col("ingestion_date"))
    known = silver.select(
        "id", "ingestion_date",
        F.last("current_price", ignorenulls=True).over(coin).alias("current_price"),
        F.last(priced, ignorenulls=True).over(coin).alias("price_date"),
        F.last("market_cap", ignorenulls=True).over(coin).alias("market_cap"),
        F.coalesce(F.date_sub(F.lead("ingestion_date").over(coin), 1), "ingestion_date").alias("until"),
    )
    days = known.withColumn("day", F.explode(F.sequence("ingestion_date", "until")))
    observed = F.col("day") == F.col("ingestion_date")
    return days.join(dates.select(F.col("ingestion_date").alias("day")).distinct(), "day", "left_semi").select(
        "id", F.col("day").alias("ingestion_date"), observed.alias("is_observed"), "current_price", "price_date", "market_cap"
    )


def index_level(silver: DataFrame, members: int = 100) -> DataFrame:
    """A cap-weighted index that starts at 100 and follows the coins that were its members the date before."""
    coin = Window.partitionBy("id").orderBy("ingestion_date")
    caps = silver.where("market_cap > 0").select(
        "id", "ingestion_date", "market_cap",
        F.lead("ingestion_date").over(coin).alias("next_date"), F.lead("market_cap").over(coin).alias("next_cap"),
    )
    largest = stored(top_n_per_group(caps, ["ingestion_date"], [F.desc("market_cap"), F.asc("id")], members), "members")
    in_order = Window.orderBy("ingestion_date")  # one row per date
    dates = largest.select("ingestion_date").distinct().withColumn("previous", F.lag("ingestion_date").over(in_order))
    moves = largest.groupBy(F.col("ingestion_date").alias("previous"), F.col("next_date").alias("ingestion_date")).agg(
        (exact_sum("next_cap").cast("double") / exact_sum("market_cap").cast("double")).alias("ratio"),
        F.count(F.lit(1)).alias("coins"),
    )
    later = F.col("previous").isNotNull()
    ratio = F.coalesce("ratio", F.lit(1.0))
    return dates.join(moves, ["previous", "ingestion_date"], "left").select(
        "ingestion_date",
        (F.product(ratio).over(in_order) * 100).alias("index_level"),
        F.when(later, (ratio - 1) * 100).alias("change_pct"),
        F.when(later, F.coalesce("coins", F.lit(0))).cast("bigint").alias("coins_compared"),
    )


def volume_spikes(silver: DataFrame, multiple: float = 3, days: int = 30) -> DataFrame:
    """Coin-days whose volume is above ``multiple`` times the median of the coin's ``days`` calendar days before."""
    before = Window.partitionBy("id").orderBy(F.unix_date("ingestion_date")).rangeBetween(-days, -1)
    n = F.size("volumes")
    middle = (F.get("volumes", F.floor((n - 1) / 2).cast("int")).cast("double") + F.get("volumes", F.floor(n / 2).cast("int"))) / 2
    return (
        silver.select("id", "ingestion_date", "total_volume", F.sort_array(F.collect_list("total_volume").over(before)).alias("volumes"))
        .withColumn("median_volume", middle)
        .where(F.col("total_volume") > multiple * F.col("median_volume"))
        .select(
            "id", "ingestion_date", "total_volume", "median_volume",
            F.try_divide("total_volume", "median_volume").alias("volume_ratio"), n.cast("bigint").alias("observations"),
        )
    )


def running_totals(silver: DataFrame) -> DataFrame:
    """Per date: volume, its totals since the month and the year began, and the cap against a month earlier."""
    daily = stored(
        silver.groupBy("ingestion_date").agg(
            exact_sum("total_volume").alias("total_volume"), exact_sum("market_cap").alias("total_market_cap")
        ),
        "daily-totals",
    )
    year = Window.partitionBy(F.year("ingestion_date")).orderBy("ingestion_date")
    month = Window.partitionBy(F.year("ingestion_date"), F.month("ingestion_date")).orderBy("ingestion_date")
    ago = daily.select(F.col("ingestion_date").alias("month_ago"), F.col("total_market_cap").alias("cap_month_ago"))
    total, earlier = F.col("total_market_cap").cast("double"), F.col("cap_month_ago").cast("double")
    return (
        daily.withColumn("month_ago", F.add_months("ingestion_date", -1)).join(ago, "month_ago", "left").select(
            "ingestion_date", "total_volume",
            F.sum("total_volume").over(month).cast("decimal(38,0)").alias("volume_mtd"),
            F.sum("total_volume").over(year).cast("decimal(38,0)").alias("volume_ytd"),
            "total_market_cap", "cap_month_ago",
            ((F.try_divide(total, earlier) - 1) * 100).alias("cap_change_pct"),
        )
    )


# Entries: each takes a session and the folder of landed tables.


def complete_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's daily history, with gaps filled by the last known price and market cap."""
    return without_gaps(cleaned_from_landed(spark, data_dir), landed_raw(spark, data_dir))


def market_index_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily level of an index of the 100 largest coins."""
    return index_level(cleaned_from_landed(spark, data_dir))


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin-days with over three times the median volume of the 30 days before."""
    return volume_spikes(cleaned_from_landed(spark, data_dir))


def time_intelligence_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date and year-to-date volume, and market cap against the same day a month earlier."""
    return running_totals(cleaned_from_landed(spark, data_dir))
