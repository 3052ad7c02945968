"""Text quality by compression: which of two Zstandard dictionaries, built from good and from bad text, helps more.

Every text is compressed in short pieces, once with each dictionary, over its whole length.  The difference of the
two sizes, relative to the text's own, says whether it reads more like the good or the bad examples; the size under the
good dictionary also shows text that merely repeats itself.  A logistic curve fitted on further labelled texts turns
these figures into the probability that a text is good.

Only a bounded sample of labelled texts is fitted on: at most ``SAMPLE`` of each label, chosen by a hash of their id, half
of them for the dictionaries and half for the curve.  Scores depend on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 4000
PIECE_BYTES = 512
DICTIONARY_BYTES = 64 << 10
KEEP_FROM = 0.3


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [piece for text in texts for piece in _pieces(text)]
    # A fixed order that mixes texts: the trainer takes what fits a bounded number of pieces.
    pieces = [pieces[k] for k in np.random.default_rng(0).permutation(len(pieces))[: 8 * SAMPLE]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on: they are the dictionary themselves
        return b"".join(pieces)[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the curve's weights; without both labels, one score for all."""

    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()
    prior: float = 1.0

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, relative gain of the good over the bad dictionary, relative size and its square."""
        good, bad = (
            zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
            )
            for d in (self.good, self.bad)
        )
        sizes = np.zeros((len(texts), 3))
        for k, text in enumerate(texts):
            for piece in _pieces(text):
                sizes[k] += len(good.compress(piece)), len(bad.compress(piece)), len(piece)
        length = np.maximum(sizes[:, 2], 64)
        gain, size = (sizes[:, 1] - sizes[:, 0]) / length, sizes[:, 0] / length
        return np.stack([np.ones(len(texts)), 10 * gain, size, size**2], axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good, from 0 to 1."""
        if not self.weights:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(
            (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w
        )
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> QualityModel:
    """A model of ``label_column`` (1 good, 0 bad) fitted on a bounded sample of the labelled texts.

    ``usable`` restricts the labels.  Labels that are NULL or belong to no document are not used.  If only one
    label occurs the model gives every text that label; with none at all, it gives 1.
    """
    labels = labels.where(usable) if usable is not None else labels
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    examples = []
    for label in (0, 1):
        # At most SAMPLE ids, so the hint below is bounded.
        chosen = labels.where(F.col(label_column) == label).select(id_column).distinct().orderBy(
            F.xxhash64(id_column)
        ).limit(SAMPLE)
        examples.append(docs.join(F.broadcast(chosen), id_column).select(
            F.lit(label).alias("label"), F.xxhash64(id_column, F.lit(1)).alias("at"), text
        ))
    # One task fits the bounded sample, so that the driver holds no texts.
    fitted = examples[0].unionByName(examples[1]).repartition(1).mapInArrow(
        _fit, "good binary, bad binary, weights array<double>, prior double"
    ).first()
    if fitted is None:  # Spark runs no task over tables that it knows to be empty
        return QualityModel()
    return QualityModel(bytes(fitted["good"]), bytes(fitted["bad"]), tuple(fitted["weights"]), fitted["prior"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all (label, at, text) rows, as one row."""
    rows = sorted((r["at"], r["text"], r["label"]) for batch in batches for r in batch.to_pylist())
    bad, good = ([text for _, text, label in rows if label == k] for k in (0, 1))
    model = QualityModel(prior=0.0 if bad and not good else 1.0)
    if bad and good:
        half = QualityModel(_dictionary(good[::2]), _dictionary(bad[::2]))
        held = (good[1::2] or good) + (bad[1::2] or bad)
        truth = np.arange(len(held)) < len(good[1::2] or good)
        model = QualityModel(half.good, half.bad, tuple(_fit_curve(half.features(held), truth.astype(float))))
    yield pa.RecordBatch.from_arrays(
        [pa.array([model.good]), pa.array([model.bad]), pa.array([list(model.weights)], pa.list_(pa.float64())), pa.array([model.prior])],
        ["good", "bad", "weights", "prior"],
    )


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the column ``into``, the probability that the text is good; a column of that name is replaced.

    NULL texts are scored as empty ones.  Equal texts have equal scores.
    """
    docs = docs.drop(into)
    schema = docs.limit(0).withColumn(into, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(text_column).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, into])

    return docs.mapInArrow(score, schema)


def _held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, fitted without the fifth of the labels that ``held_out`` marks."""
    docs, labels = _tables(spark, folder)
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels, ~_held_out()))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least KEEP_FROM, with the columns they had."""
    scored = score_quality(docs, fit_quality(docs, labels), into="_quality_score")
    return scored.where(F.col("_quality_score") >= KEEP_FROM).drop("_quality_score")
