"""Mixing sources to target weights, to the exact word.

Each source gets a share of a word budget by its weight.  A document's place
in its source is random: it follows a hash of the document.  Running sums of
word counts in that order tell which documents lie within the budget; a
budget beyond the source's size repeats it in further epochs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.llm.prefix_sums import random_cell, sum_before
from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_EPOCHS = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table of (source, source_size), one row per source.

    Sources take the weights in turn, in order of their names by code point and
    null last.  Together they get ``share`` of all words.  No target exceeds
    ``most_epochs`` times its source's size; what is cut off goes to the others
    by weight.  As sources reach their limits in order of limit per weight, one
    running sum in that order finds all targets at once.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    position = F.row_number().over(by_name) - 1
    numbered = sizes.withColumn("source_no", position.cast("long")).withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
    numbered = numbered.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights)).cast("int")))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = numbered.select(
        "*", (F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))).alias("_budget"),
        (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("_weights"))
    # The budget per weight at the first source whose limit it does not reach holds for all that follow.
    level, reach = F.col("_budget") / F.col("_weights"), F.col("limit") / F.col("weight")
    first = F.min(F.when(level <= reach, F.struct(reach.alias("reach"), "source_no", level.alias("level")))).over(whole)
    return left.withColumn("_level", first["level"]).select(
        "source", "source_size", "source_no",
        F.when(F.col("_level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("_level"))).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_epochs: float = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Needs ``doc_id``, ``text`` and ``source``; others are ignored.  Returns one row per
    input row: ``doc_id``, ``size``, ``source_size``, ``target`` (the source's budget) and
    ``taken``.  Every source gives exactly its target, rounded down to a whole
    word: full epochs of all its documents, then documents in random order up
    to the budget, the last of them in part.  Null is a source of its own;
    documents without words give nothing.  The order depends on ``seed``,
    doc_id and text alone, so reruns agree.
    """
    sized = materialize(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("key")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_epochs)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select("doc_id", "size", "key", "source_no", "source_size", "target")
    placed = sum_before(rows, "source_no", random_cell(F.col("key"), sized.count()), ["key", "doc_id"], F.col("size"), "before")
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document in a mix of all sources."""
    return mix_sources(read_corpus(spark, tables_dir, "documents"))
