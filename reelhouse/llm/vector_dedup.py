"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Vectors of one label are dealt into shards of bounded size and each shard gets
a graph of its own.  Every vector of the label then queries every shard.  A
query walks the graph with a beam; from the hits at or above the threshold it
goes on through the graph as long as it meets more.  The beam is audited with
planted queries, which lie just at the threshold from a node, and with a sample
of queries compared by brute force; it is widened until enough links are met.
All links are verified in double precision; components unite them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.cells import by_cell
from reelhouse.llm.components import connected_components
from reelhouse.llm.tables import read_corpus, spread
from reelhouse.session import materialize

COSINE = 0.98
SHARD_ROWS = 10_000
NEIGHBOURS = 12          # links kept per node; twice as many on the ground layer
BEAM = 32
AUDITED = 200            # queries per shard compared with brute force
WIDER = (32, 64, 128, 256)  # beams to try; a still wider one is slower than comparing all
PLANTED = 400            # queries made from nodes, to audit the beam where links are rare
RECALL = 0.99
AT_ONCE = 512            # nodes inserted or queried together
SLACK = 1e-4             # single precision may differ by so much from double


def _best(sims: np.ndarray, n: int) -> np.ndarray:
    """Places of the n largest values of each row, largest first."""
    n = min(n, sims.shape[1])
    top = np.argpartition(-sims, n - 1, axis=1)[:, :n]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(sims, top, 1), axis=1, kind="stable"), 1)


def _spread_out(x: np.ndarray, ids: np.ndarray, sims: np.ndarray, n: int) -> np.ndarray:
    """Choose up to n neighbours per row, nearest first, that are not closer to each other than to the node."""
    order = _best(sims, 3 * n)
    ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
    between = np.einsum("mcd,med->mce", x[ids], x[ids])
    chosen = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        blocked = (chosen & (between[:, j] > sims[:, j, None])).any(axis=1)
        chosen[:, j] = ~blocked & np.isfinite(sims[:, j])
    # The spread-out ones come first, then the nearest of the others.
    rank = np.where(chosen, 4.0, 0.0) + np.where(np.isfinite(sims), sims, -np.inf)
    take = _best(rank, n)
    return np.where(np.isfinite(np.take_along_axis(rank, take, 1)), np.take_along_axis(ids, take, 1), -1)


def _beam(x: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk one layer for many queries together: the nearest nodes met, and their similarities."""
    rows = np.arange(len(queries))[:, None]
    ids, sims = starts, np.einsum("mkd,md->mk", x[starts], queries)
    seen = np.zeros((len(queries), len(links)), bool)
    seen[rows, starts] = True
    open_ = np.ones(ids.shape, bool)
    while open_.any():
        pick = _best(np.where(open_, sims, -np.inf), 4)
        live = np.take_along_axis(open_, pick, 1)
        open_[rows, pick] = False
        near = np.where(live[:, :, None], links[np.take_along_axis(ids, pick, 1)], -1).reshape(len(queries), -1)
        near = np.sort(near, axis=1)
        fresh = (near >= 0) & ~seen[rows, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, np.where(fresh, near, ids[:, :1])] = True
        new = np.where(fresh, np.einsum("mkd,md->mk", x[near], queries), -np.inf)
        ids, sims, open_ = np.hstack([ids, near]), np.hstack([sims, new]), np.hstack([open_, fresh])
        keep = _best(sims, width)
        ids, sims, open_ = (np.take_along_axis(a, keep, 1) for a in (ids, sims, open_))
    return ids, sims


class Graph:
    """A navigable small-world graph over unit vectors; layers hold prefixes of the nodes."""

    def __init__(self, x: np.ndarray, neighbours: int = NEIGHBOURS) -> None:
        self.x, self.layers = x, []
        sizes = [len(x)]
        while sizes[-1] > 4 * neighbours:
            sizes.append(max(1, sizes[-1] // neighbours))
        for size in reversed(sizes):
            self.layers.append(self._layer(size, neighbours * (2 if size == len(x) else 1)))

    def starts(self, queries: np.ndarray) -> np.ndarray:
        """Entry points from the layers built so far."""
        at = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            at = _beam(self.x, links, queries, at, 4)[0][:, :1]
        return at

    def _layer(self, size: int, width: int) -> np.ndarray:
        links = np.full((size, width), -1, np.int64)
        done = 0
        while done < size:
            # The first batch holds all nodes of the layer above, so that entry points exist.
            above = len(self.layers[-1]) if self.layers else 1
            end = min(size, done + AT_ONCE if done else max(above, min(size, AT_ONCE)))
            for start in range(done, end, AT_ONCE):
                batch = np.arange(start, min(end, start + AT_ONCE))
                q = self.x[batch]
                peers = np.arange(done, end)
                sims = q @ self.x[peers].T
                sims[np.arange(len(batch)), batch - done] = -np.inf
                near = _best(sims, BEAM)
                ids, sims = peers[near], np.take_along_axis(sims, near, 1)
                if done:
                    old, old_sims = _beam(self.x, links, q, self.starts(q), BEAM)
                    ids, sims = np.hstack([ids, old]), np.hstack([sims, old_sims])
                chosen = _spread_out(self.x, ids, sims, width // 2)
                links[batch, :chosen.shape[1]] = chosen
            self._link_back(links, np.arange(done, end))
            done = end
        return links

    def _link_back(self, links: np.ndarray, batch: np.ndarray) -> None:
        """Let the neighbours of new nodes know them, dropping the least useful links where there are too many."""
        width = links.shape[1]
        source = np.repeat(batch, width)
        target = links[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("nd,nd->n", self.x[source], self.x[target]), target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for start in range(0, len(nodes), AT_ONCE):
            some = nodes[start:start + AT_ONCE]
            low, high = np.searchsorted(target, [some[0], some[-1] + 1])
            new = np.full((len(some), width), -1, np.int64)
            fits = np.flatnonzero(place[low:high] < width) + low
            new[np.searchsorted(some, target[fits]), place[fits]] = source[fits]
            ids = np.sort(np.hstack([links[some], new]), axis=1)
            valid = ids >= 0
            valid[:, 1:] &= ids[:, 1:] != ids[:, :-1]
            sims = np.where(valid, np.einsum("mkd,md->mk", self.x[ids], self.x[some]), -np.inf)
            chosen = _spread_out(self.x, ids, sims, width)
            links[some] = -1
            links[some, :chosen.shape[1]] = chosen

    def within(self, queries: np.ndarray, least: float, width: int) -> list[np.ndarray]:
        """Nodes of at least the given similarity to each query."""
        found = []
        ground = self.layers[-1]
        for start in range(0, len(queries), AT_ONCE):
            q = queries[start:start + AT_ONCE]
            ids, sims = _beam(self.x, ground, q, self.starts(q), width)
            for i in range(len(q)):
                hits = ids[i][sims[i] >= least]
                if len(hits) > 1:  # a dense region may reach beyond the beam
                    known, edge = set(hits.tolist()), hits
                    while len(edge):
                        near = np.unique(ground[edge])
                        near = near[near >= 0]
                        near = near[[n not in known for n in near.tolist()]] if len(near) else near
                        edge = near[self.x[near] @ q[i] >= least]
                        known.update(edge.tolist())
                    hits = np.fromiter(known, np.int64)
                found.append(hits)
        return found


def _enough(truth: list[np.ndarray], found: list[np.ndarray]) -> bool:
    return sum(len(np.intersect1d(a, b)) for a, b in zip(truth, found)) >= RECALL * sum(map(len, truth))


def planted_queries(x: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes spread over ``x``, and for each a query in a random direction from it at the given cosine."""
    nodes = np.unique(np.linspace(0, len(x) - 1, min(PLANTED, len(x))).astype(int))
    aside = np.random.default_rng(len(x)).normal(size=(len(nodes), x.shape[1]))
    aside -= np.einsum("nd,nd->n", aside, x[nodes])[:, None] * x[nodes]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return nodes, (cosine * x[nodes] + np.sqrt(1 - cosine ** 2) * aside).astype(np.float32)


def links_between(graph: Graph, queries: np.ndarray, least: float) -> list[np.ndarray]:
    """``Graph.within`` with a beam wide enough for the audited recall.

    Where links are rare, a sample of the queries holds hardly any.  Planted
    queries have one each, as far away as a link may be, which is the hardest to
    find.  If no beam is wide enough, all are compared.
    """
    sample = queries[np.unique(np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int))]
    links = [np.flatnonzero(row >= least) for row in sample @ graph.x.T]
    nodes, planted = planted_queries(graph.x, min(1.0, least + SLACK))
    for width in (w for w in WIDER if w < len(graph.x)):
        if _enough([nodes[i:i + 1] for i in range(len(nodes))], graph.within(planted, least, width)) and _enough(
                links, graph.within(sample, least, width)):
            return graph.within(queries, least, width)
    return [np.flatnonzero(row >= least) for start in range(0, len(queries), AT_ONCE) for row in queries[start:start + AT_ONCE] @ graph.x.T]


def _compare(cosine: float):
    def compare(table: pa.Table) -> dict | None:
        """Index the shard named first and query it with the shard named second."""
        ids, copies = (np.array(table[c].to_pylist(), np.int64) for c in ("id", "copies"))
        exact = np.array(table["vector"].to_pylist(), np.float64)
        exact /= np.abs(exact).max(axis=1, keepdims=True)
        exact /= np.sqrt((exact ** 2).sum(axis=1, keepdims=True))
        own, pair = np.array(table["own"].to_pylist()), table["pair"][0].as_py()
        indexed = np.flatnonzero(own == pair["first"])
        asking = np.flatnonzero(own == pair["second"])
        if not len(indexed) or not len(asking):
            return None
        indexed = indexed[np.argsort(ids[indexed] * 0x9E3779B97F4A7C1 % (1 << 61), kind="stable")]  # random layers
        unit = exact.astype(np.float32)
        found = links_between(Graph(unit[indexed]), unit[asking], cosine - SLACK)
        a = np.repeat(asking, [len(f) for f in found])
        b = indexed[np.concatenate(found)] if found else a
        true = np.concatenate([np.einsum("nd,nd->n", exact[a[i:i + 65536]], exact[b[i:i + 65536]]) >= cosine
                               for i in range(0, len(a), 65536)] or [np.empty(0, bool)]) & (a != b)
        a, b = a[true], b[true]
        # A link counts for both ends, whichever of them found it.
        both = np.unique(np.minimum(a, b) * len(ids) + np.maximum(a, b))
        if not len(both):
            return None
        a, b = both // len(ids), both % len(ids)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        low = ids.copy()
        while True:
            new = low.copy()
            np.minimum.at(new, a, low[b])
            np.minimum.at(new, b, low[a])
            if (new == low).all():
                break
            low = new
        keep = links > 0
        return {"id": ids[keep], "links": links[keep].astype(np.int64), "low": low[keep]}

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal labels with a cosine of ``cosine`` or more.

    Needs ``vec_id``, ``embedding`` and ``label``; others are ignored.  Returns one
    row per input row: ``vec_id``, ``n_links`` (others linked directly),
    ``component_id`` (smallest vec_id reachable over links, itself included) and
    ``kept`` (whether that is the row's own).  A vector links with nothing if
    its label is null or if it is null, all zeros or holds a null, NaN or
    infinite component.  Equal vectors are compared once and counted in full.
    """
    sound = F.coalesce(F.col("label").isNotNull() & F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", (sound & F.col("vec_id").isNotNull()).alias("sound"))
    classes = materialize(rows.where("sound").groupBy("label", F.size("embedding").alias("width"), F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    shards = classes.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    own = spread(F.col("id"), 1 << 20) % F.col("shards")
    dealt = classes.join(shards, ["label", "width"]).withColumn("own", own.cast("int"))
    pairs = dealt.select("label", "width", "vector", "id", "copies", "own", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("shards") - 1), lambda other: F.struct(
            F.least("own", other).alias("first"), F.greatest("own", other).alias("second")))).alias("pair"))
    met = materialize(by_cell(pairs.withColumn("key", F.xxhash64("label", "width", "pair.first", "pair.second")), "key",
                              _compare(cosine), "id long, links long, low long"), "met")
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(met.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    merged = classes.join(links, "id", "left").join(parts, "id", "left").select(
        "label", F.col("vector").alias("embedding"), F.lit(True).alias("sound"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(merged, ["label", "embedding", "sound"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def deduplicated_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links and its component."""
    return near_duplicate_vectors(read_corpus(spark, tables_dir, "embeddings"))
