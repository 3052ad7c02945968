"""Market cap by the tier that coins had at the time, beside the tier they have today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.columns import exact_sum
from stratum.plans.analytics import coin_versions
from stratum.plans.silver import cleaned_from_landed
from stratum.plans.star import build_dim_coin, build_fact

TIER = "market_cap_category"


def with_tier_at_the_time(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """``fact`` with ``tier_at_the_time``: the tier in the coin's version that is valid on the load date.

    ``versions`` has (id, valid_from, valid_to) without gaps or overlaps; the current version has no end.  Facts of coins
    or dates without a version keep a NULL tier.
    """
    valid = versions.select(
        F.col("id").alias("coin_id"), "valid_from", "valid_to", F.col(TIER).alias("tier_at_the_time")
    ).alias("v")
    on = F.expr("f.coin_id = v.coin_id AND f.ingestion_date >= v.valid_from AND (v.valid_to IS NULL OR f.ingestion_date <= v.valid_to)")
    return fact.alias("f").join(valid, on, "left").select("f.*", "tier_at_the_time")


def cap_by_both_tiers(fact: DataFrame, versions: DataFrame, dim_coin: DataFrame) -> DataFrame:
    """Per month and tier: market cap and coins by the tier at the time, and by today's."""
    both = with_tier_at_the_time(fact.select("coin_id", "ingestion_date", "market_cap"), versions).join(
        dim_coin.select("coin_id", F.col(TIER).alias("tier_today")), "coin_id", "left"
    )
    # Each fact counts once by either tier.  Summing per coin first leaves one row per coin to count.
    assigned = both.select(
        "coin_id", "market_cap", F.year("ingestion_date").alias("year"), F.month("ingestion_date").alias("month"),
        F.expr(f"stack(2, tier_at_the_time, true, tier_today, false) AS ({TIER}, at_the_time)"),
    )
    per_coin = assigned.groupBy("year", "month", TIER, "at_the_time", "coin_id").agg(exact_sum("market_cap").alias("cap"))
    cap = lambda side: F.sum(F.when(side, F.col("cap"))).cast("decimal(38,0)")
    then = F.col("at_the_time")
    return per_coin.groupBy("year", "month", TIER).agg(
        cap(then).alias("cap_at_the_time"), cap(~then).alias("cap_by_current_tier"),
        F.count_if(then).alias("coins_at_the_time"), F.count_if(~then).alias("coins_by_current_tier"),
    )


def market_cap_by_tier_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly market cap by either tier, from all raw quotes."""
    silver = cleaned_from_landed(spark, data_dir)
    return cap_by_both_tiers(build_fact(silver), coin_versions(silver), build_dim_coin(silver))
