"""Reading and writing the layer tables as Parquet folders.

Tables live at paths.  Appends go by column name and may add columns (old files read them as
NULL through ``mergeSchema``); dimension tables are replaced whole; a repair rewrites chosen date
partitions only, through dynamic partition overwrite.  The format is a parameter, so a table
format with transactions can be used where it is installed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder and the file name pattern by which a stream finds the files of a landed table.

    ``<data_dir>/<name>.parquet`` is one file, or a folder of files with any names.
    """
    folder, file = data_dir.rstrip("/"), f"{name}.parquet"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file}")
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return (f"{folder}/{file}", "*") if status.isDirectory() else (folder, file)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``, in whatever store it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def scan_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame | None:
    """Reads a stored table with merged schemas, or None when nothing is stored yet."""
    if not table_exists(spark, path):
        return None
    return spark.read.format(fmt).option("mergeSchema", "true").load(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame | None:
    """Reads a catalog table by name, or None when it does not exist (a first run)."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.table(name)


def add_missing_columns(spark: SparkSession, name: str, schema: T.StructType) -> list[str]:
    """Adds the columns of ``schema`` that a catalog table lacks and returns their names; stored rows read NULL there.

    Names are compared as Spark resolves them, so ``Fee`` is not added beside ``fee`` unless the session is case-sensitive.
    """
    fold = str if spark.conf.get("spark.sql.caseSensitive") == "true" else str.lower
    stored = {fold(column) for column in spark.table(name).columns}
    missing = [field for field in schema if fold(field.name) not in stored]
    if missing:
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    return [field.name for field in missing]


def append_to_table(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Appends to a catalog table by column name; creates the table when the catalog lacks it.

    Columns that only ``df`` has are added to the table first.  Columns that only the table has are NULL in the new rows.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        add_missing_columns(spark, name, df.schema)
        df = spark.table(name).limit(0).unionByName(df, allowMissingColumns=True)
    _balanced(df, partition_by).write.mode("append").partitionBy(*partition_by).saveAsTable(name)


def replace_table(df: DataFrame, name: str) -> None:
    """Replaces the rows and schema of a catalog table, or creates it."""
    df.write.mode("overwrite").saveAsTable(name)


def _ordered(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    if not columns:
        return df
    extra = [c for c in df.columns if c not in columns]
    return df.select(*[c for c in columns if c in df.columns], *extra)


def read_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    fmt: str = DEFAULT_FORMAT,
    schema: T.StructType | None = None,
) -> DataFrame | None:
    """Reads a stored table and puts its columns in ``columns`` order (partition columns move last on disk).

    With ``schema`` the reader skips inferring and merging file schemas; columns the files lack
    read as NULL.  Without it, file schemas are merged, so columns added by later appends appear.
    """
    if schema is not None:
        if not table_exists(spark, path):
            return None
        df = spark.read.format(fmt).schema(schema).load(path)
        return _ordered(df, columns or schema.names)
    df = scan_path(spark, path, fmt)
    return None if df is None else _ordered(df, columns)


@dataclass
class WriteResult:
    """Rows a write produced, counted while writing."""

    path: str
    rows_written: int
    metrics: dict = field(default_factory=dict)


def _observed_write(df: DataFrame, name: str, write, observe: bool = True) -> tuple[int, dict]:
    from pyspark.sql import Observation

    if not observe or df.isStreaming:
        write(df)
        return -1, {}
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    metrics = obs.get
    return int(metrics.get("rows", 0)), metrics


def _balanced(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    # Group each partition value's rows into few files; adaptive execution splits large dates.
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df


def append_evolving(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> WriteResult:
    """Creates the table or appends to it by column name; new columns are allowed."""

    def write(d: DataFrame) -> None:
        w = _balanced(d, partition_by).write.mode("append").format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)

    rows, metrics = _observed_write(df, "append", write)
    return WriteResult(path, rows, metrics)


def overwrite_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> WriteResult:
    """Replaces the table's rows and schema."""

    def write(d: DataFrame) -> None:
        d.write.mode("overwrite").format(fmt).save(path)

    rows, metrics = _observed_write(df, "overwrite", write)
    return WriteResult(path, rows, metrics)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = DEFAULT_FORMAT, observe: bool = True, balance: bool = True
) -> WriteResult:
    """Rewrites only the partitions present in ``df``; every other partition keeps its files.

    ``observe=False`` skips the row count (rows_written is then -1), as inside a micro-batch.
    ``balance=False`` writes the rows as they are dealt to tasks, a file for each task and partition.
    """

    def write(d: DataFrame) -> None:
        (
            (_balanced(d, partition_by) if balance else d)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .format(fmt)
            .partitionBy(*partition_by)
            .save(path)
        )

    rows, metrics = _observed_write(df, "repair", write, observe)
    return WriteResult(path, rows, metrics)


def empty_partitions(spark: SparkSession, path: str, column: str, values: Sequence) -> None:
    """Leaves the table at ``path`` without rows for ``values`` of its partition column."""
    stored = [value for value in values if path_exists(spark, f"{path}/{column}={value}")]
    if stored:
        empty = spark.createDataFrame([], read_table(spark, path).drop(column).schema)
        for value in stored:
            empty.write.mode("overwrite").parquet(f"{path}/{column}={value}")


@dataclass
class AppendOnceResult:
    """Batches a guarded append wrote, and those it skipped because the target had them."""

    status: str
    rows_written: int
    written_batches: list
    skipped_batches: list


def append_once(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    batch_col: str,
    fmt: str = DEFAULT_FORMAT,
) -> AppendOnceResult:
    """Appends the batches of ``df`` that the target lacks; a batch with any stored row is skipped.

    Batches are values of ``batch_col`` (a load date: one value per day), compared as small lists,
    and the append is partitioned by that column.  A NULL batch value fails the load, since it
    would never count as loaded.
    """
    incoming = [r[0] for r in df.select(batch_col).distinct().collect()]
    if any(v is None for v in incoming):
        raise ValueError(f"rows with a NULL {batch_col} cannot be loaded")
    stored = read_table(spark, path, fmt=fmt)
    done = set() if stored is None else {r[0] for r in stored.select(batch_col).distinct().collect()}
    pending = [v for v in incoming if v not in done]
    skipped = [v for v in incoming if v in done]
    if not pending:
        return AppendOnceResult("UP_TO_DATE", 0, [], skipped)
    result = append_evolving(df.where(F.col(batch_col).isin(pending)), path, [batch_col], fmt)
    return AppendOnceResult("LOADED", result.rows_written, pending, skipped)
