"""Texts whose statistics lie far from those of their language and source, by robust multivariate distances.

Each text becomes a short vector of transformed statistics.  For every language and source the centre and covariance
come from the half of the texts whose covariance determinant is smallest (minimum covariance determinant), so that
outliers cannot hide themselves by stretching the estimate.  They are found by concentration steps: estimate, measure
every Mahalanobis distance, keep the nearer half, estimate again; no such step makes the determinant larger.

Everything is built-in column functions and aggregations.  A step aggregates sums of products, which Spark combines before
the shuffle, so a source with a third of all texts is no large group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.session import shared_dir

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
#: Words in windows of three that occur again.  A window is a number: its words' hash, with the window's place in the low
#: bits, so that sorting brings equal windows together.  The places of repeated windows then say which words they cover.
REPETITION = {
    "bits": "cast(ceil(log2(size(words) + 1)) as int)",
    "windows": """sort_array(transform(
        if(size(words) < 3, cast(array() as array<int>), sequence(0, size(words) - 3)),
        k -> shiftleft(shiftrightunsigned(xxhash64(words[k], words[k + 1], words[k + 2]), bits), bits) | k))""",
    "places": """sort_array(transform(
        filter(windows, (w, k) -> shiftrightunsigned(w ^ coalesce(get(windows, k - 1), ~w), bits) = 0
                               or shiftrightunsigned(w ^ coalesce(get(windows, k + 1), ~w), bits) = 0),
        w -> w & (shiftleft(1L, bits) - 1)))""",
    "n_repeat_words": """aggregate(
        transform(places, (p, k) -> least(3L, coalesce(get(places, k + 1) - p, 3L))), 0L, (total, n) -> total + n)""",
}
#: Transformed statistics of a text, each with a spread that is added to the measured one.  Most texts have no symbols
#: or repetitions at all, and without it the least of them would be an outlier.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.07),
    "symbols": ("ln(1 + n_symbols / n_words)", 0.10),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}
#: The squared distance that one in two, and one in a thousand, of normally distributed texts exceed (chi-squared, 4 degrees).
MEDIAN, CUTOFF = 3.357, 18.47
STEPS = 4
#: Groups with fewer texts are joined: first those of a language, then all that are left.
SMALLEST_GROUP = 100


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines) of every row.

    Words are separated by ASCII white space; ``n_lines`` counts lines with a word.  NULL texts are empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column), "lang", "source", text.alias("text"))
    rows = rows.select(
        id_column, "lang", "source",
        F.transform(F.array_remove(F.split("text", f"[{SPACE}]+"), ""), lambda w: F.xxhash64(w)).alias("words"),
        (F.char_length("text") - F.regexp_count("text", F.lit(f"[{SPACE}]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    )
    for name, expression in REPETITION.items():
        rows = rows.withColumn(name, F.expr(expression))
    return rows.select(
        id_column, "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").cast("long").alias("n_lines"),
    )


def _groups(texts: DataFrame) -> DataFrame:
    """(lang, source, family): the texts that are measured together."""
    counts = texts.where("usable").groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < SMALLEST_GROUP
    of_language = F.sum(F.when(small, F.col("n"))).over(Window.partitionBy("lang"))
    return counts.withColumn("language_n", of_language).select(
        "lang", "source",
        F.when(~small, F.to_json(F.struct("lang", "source")))
        .when(F.col("language_n") >= SMALLEST_GROUP, F.to_json(F.struct("lang"))).otherwise("").alias("family"),
    )


def _distance(center: list[Column], factor: list[list[Column]]) -> Column:
    """Squared length of the solution y of factor * y = features - center, for a lower triangular factor."""
    y: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda total, j: total - factor[i][j] * y[j], range(i), F.col(name) - center[i])
        y.append(rest / factor[i][i])
    return reduce(lambda total, v: total + v * v, y, F.lit(0.0))


def _estimate(texts: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each family: columns m0.. and l00, l10, l11.."""
    names, spreads = list(FEATURES), [spread for _, spread in FEATURES.values()]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    model = texts.groupBy("family").agg(
        *(F.avg(name).alias(f"m{i}") for i, name in enumerate(names)),
        *(F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs),
    )
    for i, j in pairs:
        rest = reduce(lambda total, k: total - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), F.col(f"c{i}{j}"))
        model = model.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + spreads[i] ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    return model.select("family", *(f"m{i}" for i in range(len(names))), *(f"l{i}{j}" for i, j in pairs))


def _measured(texts: DataFrame, model: DataFrame) -> DataFrame:
    """``texts`` with their squared Mahalanobis ``distance`` from their family's centre."""
    n = range(len(FEATURES))
    distance = _distance([F.col(f"m{i}") for i in n], [[F.col(f"l{i}{j}") for j in range(i + 1)] for i in n])
    return texts.join(model, "family").select(*texts.columns, distance.alias("distance"))


def _nearer_half(measured: DataFrame) -> DataFrame:
    middle = measured.groupBy("family").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    return measured.join(middle, "family").where("distance <= middle")


def robust_distances(texts: DataFrame) -> DataFrame:
    """``texts`` (family and features) with ``distance``, by the minimum-covariance-determinant estimate of each family."""
    # The first half: the texts nearest to the median of every feature.
    medians = texts.groupBy("family").agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"m{i}") for i, name in enumerate(FEATURES)))
    for i, (_, spread) in enumerate(FEATURES.values()):
        medians = medians.withColumns({f"l{i}{j}": F.lit(spread if i == j else 0.0) for j in range(i + 1)})
    model = medians
    for _ in range(STEPS):
        model = _estimate(_nearer_half(_measured(texts, model))).checkpoint()
    measured = _measured(texts, model)
    # The nearer half spreads less than all texts do; the median distance says by how much.
    scale = measured.groupBy("family").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / MEDIAN).alias("scale")
    )
    return measured.join(scale, "family").withColumn("distance", F.col("distance") / F.col("scale")).drop("scale")


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance) of every row.

    ``base_failed`` marks texts with under 50 words or with more than half of their words in repeated windows of three;
    they are not kept and take no part in the estimates.  Others are kept if their squared distance is at most
    CUTOFF.  NULL languages and sources are groups like any other.  Repeated rows count as often as they occur.
    """
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = text_statistics(docs, id_column, text_column).withColumns(
        {"base_failed": failed, "usable": ~failed, "row": F.monotonically_increasing_id()}
    ).checkpoint()
    usable = statistics.where("usable").withColumns(
        {name: F.expr(expression) for name, (expression, _) in FEATURES.items()}
    )
    families = _groups(statistics)
    same = usable["lang"].eqNullSafe(families["lang"]) & usable["source"].eqNullSafe(families["source"])
    vectors = usable.join(families, same).select("row", "family", *FEATURES).checkpoint()
    distances = robust_distances(vectors).select("row", "distance")
    return statistics.join(distances, "row", "left").select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (F.col("usable") & (F.col("distance") <= CUTOFF)).alias("kept"), "distance",
    )


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document, and whether it is kept."""
    judged = judge_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.withColumn("kept", F.coalesce("kept", F.lit(False)))
