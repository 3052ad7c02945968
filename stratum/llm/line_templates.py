"""Boilerplate lines, found as templates that recur across documents.

Lines go down a tree of fixed depth, as log messages do: first by their number of words, then by their leading words,
where words with a digit count as variable.  In a leaf, a word that enough of its lines have in the same place is
constant; the others are variable fields.  What is left of a line is its template.  Lines whose template occurs in many
documents are dropped from all of them but the one with the smallest id.  A long line does not recur by chance, so it is
dropped as soon as a second document has the very same one.

All of it is column functions, aggregations and joins on hashes.  Equal lines are counted before they are looked into, so
a line that a third of all documents have is one row from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import shared_dir, stored

LEADING_WORDS = 3
#: Shorter lines can recur by chance and are never dropped.
SHORTEST_LINE = 4
#: A line of more words is a passage, which recurs once two documents have it.
LONGEST_SHORT_LINE = 50
#: A template must keep at least this share of a line's words.
CONSTANT_SHARE = 0.6


def _variable(word: Column) -> Column:
    return F.when(word.rlike("[0-9]"), F.lit("*")).otherwise(word)


def recurring_lines(docs: DataFrame, min_docs: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lines): hashes of the lines to drop from each document, because ``min_docs`` documents have their template.

    An equal line of over LONGEST_SHORT_LINE words is dropped from two documents on.
    The document with the smallest id keeps its lines.  Lines are separated by line feeds, words by white space.
    """
    shared_dir(docs.sparkSession)
    words = F.split(F.trim("line"), r"\s+")
    lines = (
        docs.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.explode(F.array_distinct(F.split(text_column, "\n"))).alias("line"))
        .select("id", F.xxhash64("line").alias("line_key"), words.alias("words"))
        .where(F.size("words") >= SHORTEST_LINE)
        .withColumn("leaf", F.xxhash64(F.size("words"), F.transform(F.slice("words", 1, LEADING_WORDS), _variable)))
    )
    passages = lines.where(F.size("words") > LONGEST_SHORT_LINE).select("id", "line_key").checkpoint()
    repeated = passages.groupBy("line_key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = passages.join(repeated, "line_key").where("id <> first").select("id", "line_key")
    leaves = stored(lines.groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf"), "leaves")
    lines = lines.join(leaves, "leaf").withColumn("words", F.transform("words", _variable)).checkpoint()

    distinct = lines.groupBy("leaf", "line_key", "words").agg(F.count("*").alias("times"))
    fields = distinct.select("leaf", "line_key", "times", F.posexplode("words").alias("place", "word"))
    constant = fields.where("word <> '*'").groupBy("leaf", "place", "word").agg(F.sum("times").alias("total")).where(
        F.col("total") >= min_docs
    ).select("leaf", "place", "word", F.xxhash64("place", "word").alias("constant"))
    # The constant words of a line in any order: each is hashed with its place.
    templates = fields.join(constant, ["leaf", "place", "word"], "left").groupBy("leaf", "line_key").agg(
        F.bit_xor("constant").alias("constants"), F.count("constant").alias("kept"), F.count("*").alias("of")
    ).where(F.col("kept") >= CONSTANT_SHARE * F.col("of")).select("line_key", F.xxhash64("leaf", "constants").alias("template"))

    found = lines.select("id", "line_key").join(templates, "line_key").checkpoint()
    recurring = found.select("template", "id").distinct().groupBy("template").agg(
        F.count("*").alias("docs"), F.min("id").alias("first")
    ).where(F.col("docs") >= min_docs)
    dropped = found.join(recurring, "template").where("id <> first").select("id", "line_key").unionByName(copies)
    return dropped.groupBy("id").agg(F.collect_set("line_key").alias("lines")).select(
        F.col("id").alias(id_column), "lines"
    )


def without_recurring_lines(
    docs: DataFrame, min_docs: int = 10, id_column: str = "doc_id", text_column: str = "text", count: str | None = None,
    least_left: float = 0.0,
) -> DataFrame:
    """``docs`` with recurring lines taken out of the text; ``count`` names a column for how many lines that were.

    Rows that keep less than the share ``least_left`` of their characters are dropped: they are copies of what other documents
    hold, and only a stub is left of them.  By default no row is dropped, and a text of recurring lines becomes empty.  NULL texts and texts without such
    lines stay as they are, and so do rows without an id.  Rows that share an id lose the same lines.
    """
    dropped = recurring_lines(docs, min_docs, id_column, text_column).withColumnRenamed("lines", "_dropped_lines")
    lines = F.split(text_column, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_dropped_lines", F.xxhash64(line)))
    joined = docs.join(dropped, id_column, "left")
    if least_left:
        length = F.char_length(F.array_join(kept, "\n"))
        joined = joined.where(F.col("_dropped_lines").isNull() | (length >= least_left * F.char_length(text_column)))
    text = F.when(F.col("_dropped_lines").isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_column else F.col(c) for c in docs.columns]
    if count:
        number = F.when(F.col("_dropped_lines").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
        columns.append(number.alias(count))
    return joined.select(*columns)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines, and how many were dropped."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_recurring_lines(docs, count="dropped_lines")
