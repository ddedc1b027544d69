"""Quality rules on text statistics: plain limits, and outliers among texts of the same kind.

Every text gets a few counts.  Texts that are too short or mostly repetition
fail outright.  The others are compared with their own language and source:
logarithms of their statistics form a vector, and a text far from the centre
of its group by Mahalanobis distance is rejected.  Centre and covariance are
minimum-covariance-determinant estimates, taken from the three quarters of a
group that lie closest together, so bad texts don't shift what counts as usual.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize

LEAST_WORDS = 50
MOST_REPEATED = 0.5     # share of words in repeated three-word windows
CORE = 0.75             # share of a group that its estimate is taken from
STEPS = 4               # concentration steps; each can only tighten the core
CHANCE = 1e-6           # of rejecting a text of a normally distributed group
PRIOR_TEXTS = 50        # weight of a language's own spread in the estimate of each of its sources
RESOLUTION = 0.1        # least deviation of a statistic, in log units: about a tenth
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_lines")
STATISTICS = ("word_length", "symbols", "signs", "repetition")
PAIRS = list(combinations_with_replacement(range(len(STATISTICS)), 2))
_WHITE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
_ASCII, _LATIN = bytes(range(128)), string.ascii_letters.encode()
_LATER_BYTES = bytes(range(0x80, 0xC0))  # of a character with several bytes, all but the first


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur at least twice, the first occurrence included."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again, covered = times[window] > 1, np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a text in UTF-8; words are split at ASCII white space, characters are code points."""
    words = text.split()
    joined = text.translate(None, _WHITE + _LATER_BYTES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    letters = len(joined) - len(joined.translate(None, _LATIN)) + len(joined.translate(None, _ASCII))
    return (len(words), len(joined), len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), letters, len(lines))


def with_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``COUNTS`` of each text, null counting as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")), *columns],
                                             ["doc_id", "lang", "source", *COUNTS])

    rows = documents.select("doc_id", "lang", "source", "text")
    return rows.mapInArrow(count, rows.select("doc_id", "lang", "source", *[F.lit(0).cast("long").alias(c) for c in COUNTS]).schema)


def statistics() -> Column:
    """The vector that is compared within a group: word length, symbols and other signs per hundred, repetition.

    Sound texts may repeat a line or a phrase, so repetition counts by its plain share.
    """
    words, characters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return F.array(*[F.log1p(rate) for rate in (
        F.col("word_chars") / words, 100 * F.col("n_symbols") / words,
        100 * (F.col("word_chars") - F.col("n_letters")) / characters, F.col("n_repeat_words") / words)])


def chi_square_below(x: float, freedom: int) -> float:
    """Chance that the sum of ``freedom`` squared normal numbers is below ``x``."""
    a, term, total, k = freedom / 2, 1.0, 1.0, 1
    while term > 1e-17 * total:
        term *= x / 2 / (a + k)
        total, k = total + term, k + 1
    return total * math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) if x > 0 else 0.0


def chi_square_limit(chance: float, freedom: int) -> float:
    """The value that such a sum exceeds with ``chance``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - chi_square_below(middle, freedom) > chance else (low, middle)
    return high


def distance(centre: Column, precision: Column, v: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` holds the upper triangle of the inverse covariance by rows."""
    off = [F.get(v, i) - F.get(centre, i) for i in range(len(STATISTICS))]
    return reduce(Column.__add__, [(1 if i == j else 2) * F.get(precision, at) * off[i] * off[j] for at, (i, j) in enumerate(PAIRS)])


def _estimates(cores: DataFrame, factor: float) -> DataFrame:
    """Centre and inverse covariance per group from its core's moments and its language's usual spread."""
    size = len(STATISTICS)

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples():
                covariance = np.zeros((size, size))
                for value, (i, j) in zip(row.moments, PAIRS):
                    covariance[i, j] = covariance[j, i] = value * factor
                own, n = np.array(row.means), row.n
                prior, spread = np.array(row.usual), np.square(row.spread)
                weight = n / (n + PRIOR_TEXTS)
                covariance = weight * covariance + (1 - weight) * np.diag(spread) + np.eye(size) * RESOLUTION ** 2
                inverse = np.linalg.inv(covariance)
                out.append((row.lang, row.source, (weight * own + (1 - weight) * prior).tolist(), [inverse[i, j] for i, j in PAIRS]))
            yield pd.DataFrame(out, columns=["lang", "source", "centre", "precision"])

    return cores.mapInPandas(estimate, "lang string, source string, centre array<double>, precision array<double>")


def _of_group(rows: DataFrame, groups: DataFrame, columns: list[str]) -> DataFrame:
    """Join what is known of each language and source, one row each, to the rows; nulls are groups too."""
    same = rows["lang"].eqNullSafe(groups["lang"]) & rows["source"].eqNullSafe(groups["source"])
    return rows.join(groups, same, "left").select(*[rows[c] for c in rows.columns], *[groups[c] for c in columns])


def group_estimates(rows: DataFrame) -> DataFrame:
    """Robust ``centre`` and ``precision`` for each ``lang`` and ``source`` of a stored table with vectors ``v``.

    Starting from medians and quartiles, each step measures all rows of a
    group, keeps the closest ``CORE`` of them and takes their mean and
    covariance.  A source with few texts leans on its language, so a single
    text can't define what is usual.
    """
    size, parts = len(STATISTICS), [F.get("v", i) for i in range(len(STATISTICS))]
    quartiles = [F.percentile_approx(p, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, p in enumerate(parts)]
    languages = rows.groupBy("lang").agg(*quartiles).select(
        "lang", F.array(*[F.get(f"q{i}", 1) for i in range(size)]).alias("usual"),
        F.array(*[(F.get(f"q{i}", 2) - F.get(f"q{i}", 0)) / 1.349 for i in range(size)]).alias("spread"))
    sources = rows.select("lang", "source").distinct()
    prior = materialize(sources.join(languages, sources["lang"].eqNullSafe(languages["lang"])).select(
        sources["lang"], "source", "usual", "spread"), "usual_statistics")
    nothing = F.array(*[F.lit(0.0)] * len(PAIRS))
    groups = materialize(_estimates(prior.select("*", F.lit(0).alias("n"), F.col("usual").alias("means"), nothing.alias("moments")), 1.0), "estimates")
    # A normal distribution's core has a smaller covariance than the whole: undo that.
    factor = CORE / chi_square_below(chi_square_limit(1 - CORE, size), size + 2)
    moments = [F.covar_pop(parts[i], parts[j]) for i, j in PAIRS]
    for _ in range(STEPS):
        measured = _of_group(rows, groups, ["centre", "precision"]).select(
            "lang", "source", "v", distance(F.col("centre"), F.col("precision"), F.col("v")).alias("d"))
        limits = measured.groupBy("lang", "source").agg(F.percentile_approx("d", CORE, 1000).alias("limit"))
        core = _of_group(measured, materialize(limits, "core_limits"), ["limit"]).where("d <= limit")
        found = core.groupBy("lang", "source").agg(
            F.count("*").alias("n"), F.array(*[F.avg(p) for p in parts]).alias("means"), F.array(*moments).alias("moments"))
        groups = materialize(_estimates(_of_group(found, prior, ["usual", "spread"]), factor), "estimates")
    return groups


def apply_quality_rules(documents: DataFrame, chance: float = CHANCE) -> DataFrame:
    """The ``COUNTS`` of each document, ``base_failed``, its squared ``distance`` and whether it is ``kept``.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``; others are ignored.  One
    row per input row.  A null text is empty and fails; a null language or
    source is a group of its own.  Texts that fail the plain limits have no
    part in the estimates and no distance.  An empty table gives an empty result.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = materialize(with_counts(documents).withColumn("base_failed", failed).withColumn("v", statistics()), "text_counts")
    groups = group_estimates(counted.where("not base_failed"))
    far = F.when(~F.col("base_failed"), distance(F.col("centre"), F.col("precision"), F.col("v")))
    return _of_group(counted, groups, ["centre", "precision"]).withColumn("distance", far).select(
        "doc_id", *COUNTS, "base_failed", "distance",
        F.coalesce(F.col("distance") <= chi_square_limit(chance, len(STATISTICS)), F.lit(False)).alias("kept"))


def filtered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return apply_quality_rules(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
