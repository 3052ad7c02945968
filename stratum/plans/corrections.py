"""Correcting stored tables after the fact.

* ``withdraw``           takes back all quotes of one feed and repairs what was derived from them.
* ``late_row_changes``   what the cleaned table would look like if late raw rows were admitted; ``admit_late_rows`` does it.
* ``fill_new_fields``    adds payload fields to the raw table and fills them for the rows that are stored already.
* ``add_missing_rows``   completes raw loads that a stop cut short.

Each of them rewrites only the dates that change, and a second run finds nothing to do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import exact_sum, share_pct
from stratum.market_schema import RAW_COLUMNS, RAW_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from stratum.operators.incremental import batch_values
from stratum.plans.ingest import table_paths
from stratum.plans.silver import PARTITION, clean_quotes, enrich, landed_raw, load_silver, surviving_quotes
from stratum.plans.star import build_dim_coin, build_dim_date, build_fact, load_gold
from stratum.session import ensure_utc, new_run_dir, stored
from stratum.sources.payloads import Fields, ingest_payloads, loaded_pages, raw_rows_of
from stratum.sources.replacements import finish_replacements, replace_partitions
from stratum.sources.tables import append_evolving, overwrite_table, read_landed, read_table

DATE = PARTITION[0]


def withdraw(spark: SparkSession, root: str, source: str) -> dict:
    """Deletes every quote of ``source`` from the tables under ``root``; returns the deleted raw rows per date.

    The cleaned rows and facts of the touched dates are computed anew from the raw rows that remain, and both dimensions from
    the whole cleaned table, so every table equals one built without the feed.  The raw rows go last: a run that was stopped
    still finds the touched dates when it is started again.
    """
    paths = table_paths(root)
    fact = f"{paths['gold']}/fact_prices"
    for path in (paths["silver"], fact, paths["raw"]):
        finish_replacements(spark, path)
    raw = read_table(spark, paths["raw"], schema=RAW_SCHEMA)
    deleted = {r[DATE]: r["count"] for r in raw.where(F.col("source") == source).groupBy(DATE).count().collect()}
    if not deleted:
        return {}
    touched = F.col(DATE).isin(list(deleted))
    remaining = raw.where(touched & (F.col("source") != source))
    replace_partitions(clean_quotes(remaining), paths["silver"], DATE, list(deleted))
    silver = read_table(spark, paths["silver"], schema=SILVER_SCHEMA)
    replace_partitions(build_fact(silver.where(touched)), fact, DATE, list(deleted))
    overwrite_table(build_dim_coin(silver), f"{paths['gold']}/dim_coin")
    overwrite_table(build_dim_date(silver), f"{paths['gold']}/dim_date")
    replace_partitions(remaining, paths["raw"], DATE, list(deleted))
    return deleted


def _same_key(left: str, right: str) -> Column:
    return F.expr(f"{left}.id <=> {right}.id AND {left}.{DATE} = {right}.{DATE}")


def late_row_changes(raw: DataFrame, silver: DataFrame, columns: Sequence[str] = ("market_cap",)) -> DataFrame:
    """(id, ingestion_date, change, date_changes, old_<c>, new_<c>): every row that loaded dates would hold with late rows.

    A raw row replaces the stored one if it was ingested later or, at the same instant, updated later.  ``change`` is
    'insert', 'replace', 'dominance' if only the share of the date's total differs, or NULL.  ``date_changes`` says whether
    the date gains any row.  There is an old and a new column for ``ingestion_ts``, ``market_dominance_pct`` and each of
    ``columns``.
    """
    order = ["ingestion_ts", "last_updated"]
    columns = [*dict.fromkeys([*order, "market_cap", *columns])]
    loaded = F.broadcast(silver.select(DATE).distinct())  # one row per day
    late = raw.join(loaded, DATE, "left_semi")
    derived = [c for c in columns if c not in RAW_COLUMNS]
    if derived or set(RAW_COLUMNS) <= {"id", DATE, *columns}:
        late = enrich(surviving_quotes(late)).select("id", DATE, *columns)
    else:
        late = surviving_quotes(late, ["id", DATE, *columns])
    both = silver.select("id", DATE, *columns, "market_dominance_pct").alias("s").join(late.alias("r"), _same_key("s", "r"), "full")
    # A struct is greater if its first different field is, and NULL is the smallest value.
    wins = F.expr(
        "s.ingestion_ts IS NULL OR (r.ingestion_ts IS NOT NULL"
        " AND struct(r.ingestion_ts, r.last_updated) > struct(s.ingestion_ts, s.last_updated))"
    )
    rows = both.select(
        F.coalesce("s.id", "r.id").alias("id"), F.coalesce(f"s.{DATE}", f"r.{DATE}").alias(DATE), wins.alias("wins"),
        F.col("s.ingestion_ts").isNull().alias("inserted"), F.col("s.market_dominance_pct").alias("old_market_dominance_pct"),
        *[F.col(f"s.{c}").alias(f"old_{c}") for c in columns],
        *[F.when(wins, F.col(f"r.{c}")).otherwise(F.col(f"s.{c}")).alias(f"new_{c}") for c in columns],
    )
    totals = F.broadcast(rows.groupBy(DATE).agg(exact_sum("new_market_cap").alias("total"), F.bool_or("wins").alias("date_changes")))
    old, new = F.col("old_market_dominance_pct"), F.col("new_market_dominance_pct")
    share = F.when(F.col("date_changes"), share_pct("new_market_cap", "total", 4)).otherwise(old)
    change = F.when(F.col("inserted"), "insert").when(F.col("wins"), "replace").when(~old.eqNullSafe(new), "dominance")
    return rows.join(totals, DATE).withColumn("new_market_dominance_pct", share).select(
        "id", DATE, change.alias("change"), "date_changes", old, new,
        *[f"{side}_{c}" for c in columns for side in ("old", "new")],
    )


def admit_late_rows(spark: SparkSession, raw: DataFrame, silver_path: str) -> list:
    """Puts late raw rows into the dates that the cleaned table holds; returns the dates that were rewritten.

    Afterwards ``late_row_changes`` reports no change.
    """
    finish_replacements(spark, silver_path)
    silver = read_table(spark, silver_path, schema=SILVER_SCHEMA)
    columns = [c for c in SILVER_COLUMNS if c not in ("id", DATE, "market_dominance_pct")]
    rows = stored(late_row_changes(raw, silver, columns).where("date_changes"), "late-rows")
    dates = batch_values(rows, DATE)
    repaired = rows.select(*[c if c in ("id", DATE) else F.col(f"new_{c}").alias(c) for c in SILVER_COLUMNS])
    replace_partitions(repaired, silver_path, DATE, dates)
    return dates


def fill_new_fields(spark: SparkSession, payloads: DataFrame, raw_path: str, fields: Fields) -> list:
    """Adds ``fields`` of the landed payloads to the stored raw table, old rows included; returns the rewritten dates.

    Each stored row takes the values of the coin object it was loaded from.  That object is found by the row's own 21 values;
    where several are equal in all of them, they are dealt out one to one.  Rows whose payload is no longer there get NULL.
    """
    finish_replacements(spark, raw_path)
    raw = read_table(spark, raw_path)
    names = [name for name, _ in fields]
    lacking = [name for name in names if name not in raw.columns]
    raw = raw.withColumns({name: F.lit(None).cast(dtype) for name, dtype in fields if name in lacking})
    objects = raw_rows_of(payloads, loaded_pages(payloads, raw), fields)

    def numbered(rows: DataFrame, carried: Sequence[str]) -> DataFrame:
        same = Window.partitionBy("row").orderBy(*names)
        return rows.select(F.struct(*RAW_COLUMNS).alias("row"), *carried).withColumn("copy", F.row_number().over(same))

    kept = [c for c in raw.columns if c not in RAW_COLUMNS]
    found = numbered(objects, names).select("row", "copy", F.struct(*names).alias("found"))
    filled = numbered(raw, kept).join(found, ["row", "copy"], "left")
    if lacking:
        dates = batch_values(raw, DATE)
    else:
        differs = [~F.col(name).eqNullSafe(F.col(f"found.{name}")) for name in names]
        dates = batch_values(filled.where("found IS NOT NULL").where(F.greatest(*differs, F.lit(False))).select("row.*"), DATE)
    value = lambda c: F.when(F.col("found").isNotNull(), F.col(f"found.{c}")).otherwise(F.col(c)).alias(c) if c in names else F.col(c)
    replace_partitions(
        filled.where(F.col(f"row.{DATE}").isin(dates)).select("row.*", *[value(c) for c in kept]), raw_path, DATE, dates
    )
    return dates


def add_missing_rows(spark: SparkSession, payloads: DataFrame, raw_path: str) -> DataFrame:
    """Adds the rows that stopped loads left out of the raw table; returns (source, ingestion_date, rows_before, rows_added).

    A load takes one fetch run per feed and day, and its rows share the run's instant.  What the run's payloads hold and the
    table lacks is missing, repeated rows counted one by one.  Complete loads are left alone.
    """
    raw = read_table(spark, raw_path, schema=RAW_SCHEMA).select(*RAW_COLUMNS)
    batch = ["source", DATE]
    wanted = stored(raw_rows_of(payloads, loaded_pages(payloads, raw)), "expected-rows")
    before = raw.groupBy(*batch).agg(F.count("*").alias("rows_before"))
    counts = wanted.groupBy(*batch).agg(F.count("*").alias("rows")).join(before, batch, "right")
    counts = stored(counts.select(*batch, "rows_before", F.greatest(F.col("rows") - F.col("rows_before"), F.lit(0)).alias("rows_added"))
                    .fillna(0, ["rows_added"]), "load-counts")
    partial = F.broadcast(counts.where("rows_added > 0").select(*batch))  # one row per feed and day
    missing = wanted.join(partial, batch, "left_semi").exceptAll(raw.join(partial, batch, "left_semi"))
    missing = stored(missing.select(*RAW_COLUMNS), "missing-rows")
    if not missing.isEmpty():
        append_evolving(missing, raw_path, PARTITION)
    return counts


# Entries: each takes a session and the folder of landed tables.


def withdraw_source(spark: SparkSession, data_dir: str, source: str = "manual_backfill") -> DataFrame:
    """Takes the manual backfill out of tables built from all raw quotes; the cleaned rows of the dates it had touched."""
    root = new_run_dir(spark, "withdraw")
    paths = table_paths(root)
    append_evolving(landed_raw(spark, data_dir), paths["raw"], PARTITION)
    load_silver(spark, read_table(spark, paths["raw"], schema=RAW_SCHEMA), paths["silver"])
    load_gold(spark, read_table(spark, paths["silver"], schema=SILVER_SCHEMA), paths["gold"])
    deleted = withdraw(spark, root, source)
    return read_table(spark, paths["silver"], schema=SILVER_SCHEMA).where(F.col(DATE).isin(list(deleted))).select(
        "id", DATE, "ingestion_ts", "source", "current_price", "market_cap", "market_dominance_pct", "market_cap_category"
    )


def late_row_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that an earlier run's cleaned table would gain or change if late raw quotes were admitted."""
    changes = late_row_changes(landed_raw(spark, data_dir), read_landed(spark, data_dir, "prior_prices"))
    return changes.where("change IS NOT NULL").select(
        "id", DATE, "change", "old_ingestion_ts", "new_ingestion_ts", "old_market_cap", "new_market_cap",
        F.col("old_market_dominance_pct").alias("old_dominance_pct"), F.col("new_market_dominance_pct").alias("new_dominance_pct"),
    )


#: Fields that payloads carry and the first contract left out.
NEW_FIELDS = [("fully_diluted_valuation", T.LongType()), ("ath_date", T.StringType())]


def backfill_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed payloads, then adds two more of their fields to the stored rows."""
    ensure_utc(spark)
    payloads, path = read_landed(spark, data_dir, "market_payloads"), new_run_dir(spark, "raw")
    ingest_payloads(spark, payloads, path)
    fill_new_fields(spark, payloads, path, NEW_FIELDS)
    return read_table(spark, path).select("id", "ingestion_ts", DATE, "source", "market_cap", *[name for name, _ in NEW_FIELDS])
