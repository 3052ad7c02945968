"""Streamed loads end equal to the batch result, with late files and a restart in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stratum.market_schema import SILVER_COLUMNS
from stratum.plans.silver import clean_quotes
from stratum.streaming import partitions
from stratum.streaming.quotes import silver_batch_writer, stream_daily_cap, stream_hourly_bars, stream_silver
from tests.frames import compare


def _split_files(spark, folder, target, parts=3):
    """Writes the raw table as several files, newest dates first, so older dates arrive late."""
    raw = spark.read.parquet(f"{folder}/raw_quotes.parquet")
    days = sorted(r[0] for r in raw.select("ingestion_date").distinct().collect())
    chunks = [days[i::parts] for i in range(parts)]
    for i, chunk in enumerate(reversed(chunks)):
        raw.where(F.col("ingestion_date").isin(chunk)).coalesce(1).write.parquet(f"{target}/part-{i}")
    return raw


def _move_in(src_dir, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.link(os.path.join(src_dir, f), os.path.join(dst_dir, f"{name}-{f}"))


def test_stream_silver_with_restart_equals_batch(spark, sf0001, scratch):
    raw = _split_files(spark, sf0001, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    _move_in(f"{scratch}/parts/part-0", inbox, "a")
    stream_silver(spark, inbox, f"{scratch}/out")
    _move_in(f"{scratch}/parts/part-1", inbox, "b")
    _move_in(f"{scratch}/parts/part-2", inbox, "c")
    final = stream_silver(spark, inbox, f"{scratch}/out").select(*SILVER_COLUMNS).toPandas()
    assert not compare(final, clean_quotes(raw).toPandas())


def test_replay_after_a_stop_between_delete_and_write_loses_no_row(spark, sf0001, scratch, monkeypatch):
    raw = spark.read.parquet(f"{sf0001}/raw_quotes.parquet")
    half = F.pmod(F.xxhash64(*raw.columns), F.lit(2))
    write = silver_batch_writer(f"{scratch}/silver", f"{scratch}/staged")
    write(raw.where(half == 0), 0)

    def stop_half_way(rows, path, partition_by, observe):
        lost = next(name for name in os.listdir(path) if name.startswith("ingestion_date="))
        os.rename(f"{path}/{lost}", f"{scratch}/{lost}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(partitions, "overwrite_partitions", stop_half_way)
        with pytest.raises(RuntimeError, match="stopped"):
            write(raw.where(half == 1), 1)
    write(raw.where(half == 1), 1)
    final = spark.read.parquet(f"{scratch}/silver").select(*SILVER_COLUMNS).toPandas()
    assert not compare(final, clean_quotes(raw).toPandas())


def test_stream_daily_cap_equals_batch(spark, sf0001, scratch):
    raw = _split_files(spark, sf0001, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    for i in range(3):
        _move_in(f"{scratch}/parts/part-{i}", inbox, f"p{i}")
    got = stream_daily_cap(spark, inbox, f"{scratch}/out").toPandas()
    want = clean_quotes(raw).groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("coins"), F.sum(F.col("market_cap").cast("decimal(38,0)")).alias("total_market_cap")
    ).toPandas()
    assert not compare(got, want)


def test_stream_bars_count_repeats_once(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/raw_quotes.parquet")
    inbox = f"{scratch}/inbox"
    raw.coalesce(1).write.parquet(f"{scratch}/one")
    raw.limit(50).coalesce(1).write.parquet(f"{scratch}/repeat")
    _move_in(f"{scratch}/one", inbox, "a")
    _move_in(f"{scratch}/repeat", inbox, "b")
    got = stream_hourly_bars(spark, inbox, f"{scratch}/out")
    distinct = raw.distinct().where(F.col("current_price").isNotNull())
    want = distinct.groupBy("id", F.date_trunc("hour", "ingestion_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("quotes")
    )
    differing = got.select("id", "hour_start", "quotes").exceptAll(want.select("id", "hour_start", "quotes"))
    assert differing.count() == 0 and got.count() == want.count()


def test_stream_silver_merges_rows_of_one_key_across_batches(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/raw_quotes.parquet")
    bucket = F.pmod(F.xxhash64(*raw.columns), F.lit(4))
    inbox = f"{scratch}/inbox"
    for i in range(4):
        raw.where(bucket == i).coalesce(1).write.parquet(f"{scratch}/parts/b{i}")
        _move_in(f"{scratch}/parts/b{i}", inbox, f"b{i}")
    final = stream_silver(spark, inbox, f"{scratch}/out").select(*SILVER_COLUMNS).toPandas()
    assert not compare(final, clean_quotes(raw).toPandas())


def test_stream_bars_resume_after_stop(spark, sf0001, scratch):
    raw = _split_files(spark, sf0001, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    _move_in(f"{scratch}/parts/part-0", inbox, "a")
    stream_hourly_bars(spark, inbox, f"{scratch}/out")
    _move_in(f"{scratch}/parts/part-1", inbox, "b")
    _move_in(f"{scratch}/parts/part-2", inbox, "c")
    got = stream_hourly_bars(spark, inbox, f"{scratch}/out")
    priced = raw.distinct().where(F.col("current_price").isNotNull())
    want = priced.groupBy("id", F.date_trunc("hour", "ingestion_ts").alias("hour_start")).agg(
        F.max("current_price").alias("high"), F.min("current_price").alias("low"), F.count(F.lit(1)).alias("quotes"))
    cols = ["id", "hour_start", "high", "low", "quotes"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0 and got.count() == want.count()
