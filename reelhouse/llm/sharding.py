"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  All start in random shards.  In every
round each linked document looks where most of its neighbours are and moves
there if the shard's quota allows; a shard with less room than applicants
takes a matching share of them, group by group.  In the end documents without
links, and linked ones only where they must, fill the shards up to sizes that
are at most one row apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.prefix_sums import CELL_ROWS, random_cell, sum_before
from reelhouse.llm.tables import read_corpus
from reelhouse.session import materialize

SHARDS = 8
ROUNDS = 4


def _pick(values: list, index: Column) -> Column:
    """The value for a shard, from a list with one entry per shard."""
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def _unit(*key) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.xxhash64(*key) / F.lit(2.0 ** 64) + 0.5


def _per_shard(rows: DataFrame, shard: str, amount: Column, shards: int) -> list[int]:
    """Sums by shard; there are as many rows as shards."""
    found = {r[0]: r[1] for r in rows.groupBy(shard).agg(amount).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _propagate(state: DataFrame, capacity: float, shards: int, turn: int) -> DataFrame:
    """One round of moves towards neighbours' shards."""
    pieces = materialize(state.where("members > 1").groupBy("group", "shard").agg(
        F.count("*").alias("n"), F.max("members").alias("members")), "pieces")
    held = _per_shard(pieces, "shard", F.sum("n"), shards)
    room = [max(0.0, capacity - h) for h in held]
    rank = F.struct("n", F.xxhash64("group", "shard"))
    best = pieces.where(_pick(room, F.col("shard")) > 0).groupBy("group").agg(
        F.max(rank).alias("best"), F.max_by("shard", rank).alias("target"))
    moves = materialize(pieces.join(best, "group").where(rank < F.col("best")).select("group", "shard", "target", "n"), "moves")
    wanted = _per_shard(moves, "target", F.sum("n"), shards)
    share = [min(1.0, r / w) if w else 0.0 for r, w in zip(room, wanted)]
    # Groups move whole, but one that is large beside a shard may be let in partly.
    draw = F.when(F.col("members") * 50 > capacity, _unit("key", F.lit(turn))).otherwise(_unit("group", F.lit(turn)))
    moved = state.join(moves.select("group", "shard", "target"), ["group", "shard"], "left")
    return materialize(moved.withColumn("shard", F.when(draw < _pick(share, F.col("target")), F.col("target")).otherwise(
        F.col("shard"))).select(*state.columns), "shards")


def balanced_shards(documents: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Assign every document to a shard; row counts differ by at most one.

    Needs ``doc_id`` and ``text``; others are ignored.  Returns one row per input
    row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` (of a
    null text: 0), ``shard`` and ``slot``, which numbers a shard's documents from 0.
    Null texts count as equal to each other.  The result depends on the rows
    alone.  What meets on the driver has one row per shard.
    """
    sized = materialize(documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text", F.octet_length("text")).alias("group"), F.xxhash64("doc_id", "text").alias("key")), "sizes")
    total = sized.count()
    groups = sized.groupBy("group").agg(F.count("*").alias("members"))
    state = materialize(sized.join(groups, "group").withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")), "shards")
    for turn in range(rounds):
        state = _propagate(state, total / shards, shards, turn)

    # Rank each shard's rows, linked groups first; what exceeds the shard's size moves to where rows are missing.
    linked = F.col("members") > 1
    parts = F.ceil(F.col("members") / CELL_ROWS)
    cell = F.when(linked, random_cell(F.col("group"), total) * 1_000_000 + F.floor(_unit("key", F.lit("part")) * parts)).otherwise(
        (random_cell(F.col("key"), total) + total + 64) * 1_000_000)
    ranked = sum_before(state.withColumn("linked", linked), "shard", cell, [~linked, "group", "key", "doc_id"], F.lit(1), "rank")
    counts = _per_shard(state, "shard", F.count("*"), shards)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    surplus, gaps = [max(0, c - q) for c, q in zip(counts, sizes)], [max(0, q - c) for c, q in zip(counts, sizes)]
    upto = lambda values: [sum(values[:i]) for i in range(len(values) + 1)]
    place = _pick(upto(surplus)[:-1], F.col("shard")) + F.col("rank") - _pick(sizes, F.col("shard"))
    ends = F.array(*[F.lit(e) for e in upto(gaps)[1:]])
    target = F.size(F.filter(ends, lambda e: e <= F.col("place")))
    stays = F.col("rank") < _pick(sizes, F.col("shard"))
    return ranked.withColumn("place", place).withColumn("target", target).select(
        "doc_id", "size", "text_crc32", F.when(stays, F.col("shard")).otherwise(F.col("target")).cast("int").alias("shard"),
        F.when(stays, F.col("rank")).otherwise(
            _pick(counts, F.col("target")) + F.col("place") - _pick(upto(gaps)[:-1], F.col("target"))).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts; the law that holds is named in ``law``."""
    return balanced_shards(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
