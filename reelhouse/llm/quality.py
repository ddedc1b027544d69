"""Text quality by a linear support-vector machine over naive Bayes features.

A text is the set of its n-grams: single words, pairs of words, and runs of
three characters with letters and digits reduced to their kind.  Each n-gram
weighs as much as its log-count ratio, the log of how much more often it
occurs in good texts than in bad ones, and a hinge-loss classifier is fitted
on the unit-length vectors by dual coordinate descent.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.hashing import mix, word_hashes
from reelhouse.llm.tables import read_corpus

BITS = 18                 # of the word table, and of the character table beside it
SIZE = 1 << (BITS + 1)
TRAINING_ROWS = 20_000    # bound of the labelled sample that the model is fitted on
EPOCHS = 12
COST = 1.0
STEEPNESS = 4.0           # of the curve from margins to scores
_WHITE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _kinds() -> np.ndarray:
    """Kind of each byte: letters, digits and bytes beyond ASCII as groups, each other sign as itself."""
    kinds = np.zeros(256, np.int32)
    for group, signs in enumerate((string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\n\r"), 1):
        kinds[[ord(c) for c in signs]] = group
    kinds[128:] = 1
    kinds[[ord(c) for c in string.punctuation]] = np.arange(6, 6 + len(string.punctuation))
    return kinds


KINDS = _kinds()


class Indicators:
    """Finds the distinct n-grams of a text as sorted positions in the feature table."""

    def __init__(self) -> None:
        self.seen = np.zeros(SIZE, bool)

    def __call__(self, text: bytes) -> np.ndarray:
        words = word_hashes(text.translate(_WHITE))
        shift = np.uint64(64 - BITS)
        self.seen[(words >> shift).astype(np.int64)] = True
        self.seen[(mix(words[:-1] * np.uint64(3) + words[1:]) >> shift).astype(np.int64)] = True
        kinds = KINDS[np.frombuffer(text, np.uint8)]
        if len(kinds) > 2:
            self.seen[(1 << BITS) + ((kinds[:-2] << 12) | (kinds[1:-1] << 6) | kinds[2:])] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass
class QualityModel:
    ratios: np.ndarray   # log-count ratio of each feature
    weights: np.ndarray  # ratio times fitted weight
    bias: float

    def score(self, found: np.ndarray) -> float:
        length = float(np.sqrt(np.square(self.ratios[found]).sum()))
        margin = self.bias + (float(self.weights[found].sum()) / length if length else 0.0)
        return float(1 / (1 + np.exp(-np.clip(STEEPNESS * margin, -500, 500))))


def fit(texts: Sequence[str | None], good: Sequence[int]) -> QualityModel:
    """Fit on labelled texts.  With one class alone, every text scores for that class; with none, 0.5."""
    indicators, y = Indicators(), np.where(np.asarray(good) == 1, 1.0, -1.0)
    rows = [indicators((t or "").encode()) for t in texts]
    counts = {sign: np.ones(SIZE) for sign in (1.0, -1.0)}
    for found, sign in zip(rows, y):
        counts[sign][found] += 1
    n = {sign: (y == sign).sum() for sign in counts}
    if not n[1.0] or not n[-1.0]:
        return QualityModel(np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), float(np.sign(n[1.0] - n[-1.0])))
    ratios = np.log(counts[1.0] / (n[1.0] + 2)) - np.log(counts[-1.0] / (n[-1.0] + 2))
    ratios[(counts[1.0] == 1) & (counts[-1.0] == 1)] = 0  # never seen: no evidence
    values = []
    for found in rows:
        v = ratios[found]
        values.append(v / max(1e-12, np.sqrt(v @ v)))
    # Dual coordinate descent; both classes weigh the same, the bias is a feature of value 1.
    w, bias, alpha = np.zeros(SIZE), 0.0, np.zeros(len(rows))
    limit = np.where(y > 0, COST * len(y) / (2 * n[1.0]), COST * len(y) / (2 * n[-1.0]))
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            found, v = rows[i], values[i]
            gradient = y[i] * (w[found] @ v + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[found] += step * v
                bias += step
                alpha[i] = new
    return QualityModel(ratios.astype(np.float32), (ratios * w).astype(np.float32), bias)


def fit_quality(documents: DataFrame, labels: DataFrame, training: Column, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on the documents that ``labels`` marks and ``training`` (a condition on doc_id) allows.

    At most ``max_rows`` labelled documents are used, those with the least hash
    of their doc_id, so the same tables always give the same model.  The
    sample's size bound lets its ids be broadcast and one task fit the model.
    """
    chosen = labels.where(training & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, good = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            good += batch.column("quality").to_pylist()
        model = fit(texts, good)
        yield pa.RecordBatch.from_pydict({"ratios": [model.ratios.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]})

    # repartition, not coalesce: the scan stays parallel and only the sample meets in one task.
    row = sample.repartition(1).sortWithinPartitions("doc_id", "text", "quality").mapInArrow(
        train, "ratios binary, weights binary, bias double").first()
    if row is None:
        return fit([], [])
    return QualityModel(np.frombuffer(row.ratios, np.float32), np.frombuffer(row.weights, np.float32), row.bias)


def score_quality(documents: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document with its ``score``, 0 to 1; a null text counts as empty."""
    if "score" in keep:
        raise ValueError("the column named score would be overwritten; rename it first")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few MB whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators, fitted = Indicators(), shared.value
        for batch in batches:
            texts = batch.column("_scored").cast(pa.binary()).to_pylist()
            scores = pa.array([fitted.score(indicators(t or b"")) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), scores], [*keep, "score"])

    rows = documents.select(*keep, F.col("text").alias("_scored"))
    return rows.mapInArrow(score, documents.select(*keep, F.lit(0.0).alias("score")).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn quality from two thirds of the labelled documents and score every document."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = fit_quality(docs, read_corpus(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
