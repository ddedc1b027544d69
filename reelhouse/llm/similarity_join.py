"""Joining documents with similar sets of word n-grams by chosen paths.

Each document is the set of its five-word shingles.  Sets are split again and
again on a shared token: at every step a few hash functions are drawn from
the path that led to the bucket, and a set moves to the buckets named by its
least token under each of them.  Two sets of similarity s choose the same
token with probability s, so similar sets stay together while chance
companions part.  Small buckets are compared by brute force, and so are
buckets that no longer fall apart, because their sets are alike.  Runs with
other hash functions are added until a pair at the threshold is found with
the target probability.  Every pair that meets is checked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.cells import by_cell, least_linked, with_cells
from reelhouse.llm.components import connected_components
from reelhouse.llm.hashing import min_hashes, mix, shingle_set
from reelhouse.llm.tables import plain_words, read_corpus
from reelhouse.session import materialize

HASHES = 32          # hash functions that paths draw from
BRANCHES = 4         # tokens chosen per set in the first step of a run
LATER_BRANCHES = 2   # and in later steps
SMALL_BUCKET = 200   # compared by brute force at once
BLOCK = 500          # sets per block of a large bucket
MAX_STEPS = 8        # after so many splits a bucket is compared in blocks
COLUMNS_AT_ONCE = 8192


def runs_for(recall: float, similarity: float) -> int:
    """Runs that find a pair of the given similarity with probability ``recall`` if buckets are split twice."""
    stays = similarity * (1 - (1 - similarity) ** LATER_BRANCHES)
    return max(1, math.ceil(math.log(1 - recall) / (BRANCHES * math.log(1 - stays))))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: a fingerprint of its whole shingle set, and its least hashes."""
    for batch in batches:
        prints, tokens = [], []
        for text in batch.column("words").cast(pa.binary()).to_pylist():
            shingles = shingle_set(text or b"")
            if not len(shingles):
                prints.append(None), tokens.append(None)
                continue
            prints.append(b"".join(int(x).to_bytes(8, "little") for x in (
                len(shingles), np.add.reduce(shingles), np.bitwise_xor.reduce(mix(shingles + np.uint64(1))))))
            tokens.append(min_hashes(shingles, HASHES))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints, pa.binary()), pa.array(tokens, pa.list_(pa.int32()))],
            ["doc_id", "print", "tokens"])


def _split(members: DataFrame, sets: DataFrame) -> DataFrame:
    """One step: each set goes to the buckets of its least tokens under the path's functions."""
    chosen = F.transform(F.sequence(F.lit(0), F.lit(LATER_BRANCHES - 1)), lambda b: F.xxhash64(
        "path", b, F.get("tokens", F.pmod(F.xxhash64("path", b), F.lit(HASHES)).cast("int"))))
    return members.join(sets.select("id", "tokens"), "id").select(
        "id", F.col("n").alias("parent_n"), F.explode(F.array_distinct(chosen)).alias("path"))


def _buckets(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Buckets to compare, as rows (id, path, n); equal buckets of several paths appear once."""
    runs = runs_for(recall, similarity)
    total = sets.count()
    start = sets.select("id", "tokens", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))).alias("path"))
    chosen = F.transform(F.sequence(F.lit(0), F.lit(BRANCHES - 1)), lambda b: F.xxhash64(
        "path", b, F.get("tokens", F.pmod(F.col("path") * BRANCHES + b, F.lit(HASHES)).cast("int"))))
    split = start.select("id", F.lit(total).cast("long").alias("parent_n"), F.explode(chosen).alias("path"))
    done = []
    for step in range(1, MAX_STEPS + 1):
        sizes = split.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        split = materialize(split.join(sizes, "path"), "paths")
        # A bucket that keeps most of its parent holds sets that are alike, as do few sets.
        alike = F.col("n") >= F.col("parent_n") * similarity ** 2
        ready = (F.col("n") <= SMALL_BUCKET) | alike | F.lit(step == MAX_STEPS)
        done.append(split.where(ready).select("id", "path", "n"))
        rest = split.where(~ready)
        if rest.isEmpty():
            break
        split = _split(rest, sets)
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    marks = found.groupBy("path").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("s"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("x"))
    once = marks.groupBy("n", "s", "x").agg(F.min("path").alias("path"))
    return materialize(found.select("id", "path").join(once.select("path", "n"), "path").distinct(), "buckets")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    n, owner = len(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count[column] > 1
    names, column = np.unique(column[several], return_inverse=True)
    owner, out = owner[several], np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, len(names), COLUMNS_AT_ONCE):
        low, high = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        part = np.zeros((n, min(COLUMNS_AT_ONCE, len(names) - start)), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        out += part @ part.T
    return out


def _compare(similarity: float):
    def compare(cell: pa.Table) -> dict | None:
        ids = np.array(cell["id"].to_pylist())
        ids, first = np.unique(ids, return_index=True)
        if len(ids) < 2:
            return None
        get = lambda name: [cell[name][int(i)].as_py() for i in first]
        sets = [np.frombuffer(b, np.uint64) for b in get("shingles")]
        size = np.array([len(s) for s in sets], np.float32)
        shared = _shared(sets)
        linked = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-3
        np.fill_diagonal(linked, False)
        place = cell["cell"][0].as_py()
        if place["first"] != place["second"]:
            own = np.array(get("own"))
            linked &= own[:, None] != own[None, :]
        # A pair that meets in several buckets belongs to the one with the least path.
        earlier = [np.array([p for p in paths if p < place["path"]], np.int64) for paths in get("paths")]
        if linked.any() and sum(map(len, earlier)):
            linked &= _shared(earlier) == 0
        if not linked.any():
            return None
        low, keep = least_linked(linked), linked.any(axis=1)
        copies = np.array(get("copies"), np.int64)
        return {"id": ids[keep], "links": (linked @ copies)[keep], "low": ids[low][keep]}

    return compare


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = 200  # texts at once, so that a batch of shingles stays small
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            sets = [shingle_set(t or b"").tobytes() for t in part.column("words").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("id", "copies", "paths", "cells")), pa.array(sets, pa.binary())],
                ["id", "copies", "paths", "cells", "shingles"])


def similarity_join(documents: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Link documents whose five-word shingle sets have a Jaccard similarity of ``similarity`` or more.

    Needs columns ``doc_id`` and ``text``; others are ignored.  Returns one row
    per input row: ``doc_id``, ``n_links`` (other documents linked directly) and
    ``class_id`` (the smallest doc_id reachable over links, itself included).
    Words are compared in lower case without punctuation.  Documents with equal
    shingle sets are compared once and all count as links of each other.  A
    text shorter than five words is one shingle; a null text or one without
    words links with nothing.  Repeated rows of one doc_id count as copies.
    """
    docs = documents.select("doc_id", plain_words(F.col("text")).alias("words"))
    signed = materialize(docs.mapInArrow(_signatures, "doc_id long, print binary, tokens array<int>"), "signatures")
    sets = materialize(signed.where("print is not null and doc_id is not null").groupBy("print").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.any_value("tokens").alias("tokens")), "sets")
    buckets = _buckets(sets, similarity, recall)

    cells = buckets.withColumn("cell", F.explode(with_cells(F.col("n"), F.col("id"), BLOCK)))
    places = cells.groupBy("id").agg(
        F.array_sort(F.collect_set("path")).alias("paths"),
        F.collect_list(F.struct("path", "cell.first", "cell.second", "cell.own")).alias("cells"))
    wanted = places.join(sets.select("id", "copies"), "id")
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(wanted, "id").select(
        "id", "copies", "paths", "cells", plain_words(F.col("text")).alias("words"))
    held = "id long, copies long, paths array<long>, cells array<struct<path:long,first:int,second:int,own:int>>"
    members = texts.mapInArrow(_with_shingles, f"{held}, shingles binary").select(
        "id", "copies", "paths", "shingles", F.explode("cells").alias("cell")).select(
        "id", "copies", "paths", "shingles", "cell", F.col("cell.own").alias("own"),
        F.xxhash64("cell.path", "cell.first", "cell.second").alias("key"))
    met = materialize(by_cell(members, "key", _compare(similarity), "id long, links long, low long"), "met")

    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(met.select(F.col("id").alias("a"), F.col("low").alias("b")))
    classes = sets.select("print", "id", "copies").join(links, "id", "left").join(
        parts.withColumnRenamed("node", "id"), "id", "left").select(
        "print", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("class_id"))
    return signed.select("doc_id", "print").join(classes, "print", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of direct links."""
    return similarity_join(read_corpus(spark, tables_dir, "documents"))
