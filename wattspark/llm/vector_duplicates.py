"""Near-duplicate vectors through navigable small-world graphs.

The vectors are dealt to shards, each with a hierarchical graph of its own, kept
as a file in the shared folder. Every vector is searched for in every shard. An
audit against brute force widens a shard's beam until its recall is high enough,
and a query whose whole beam lies within the threshold is compared with the whole
shard. Cosines are then computed in double precision, and linked vectors united.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattspark.llm.components import connected_components, united
from wattspark.llm.staging import written
from wattspark.session import run_folder, spread

#: Most vectors of a shard, which a task holds in memory, and fewest shards, for parallel building.
SHARD_VECTORS, LEAST_SHARDS = 100_000, 6
#: Neighbours kept per vector, the width of the beam that looks for them, and the first one that the audit tries.
NEIGHBOURS, BEAM, FIRST_BEAM = 16, 32, 8
#: Vectors per shard that the audit asks for, and the recall that it wants.
AUDITED, RECALL = 500, 0.99
#: Numbers in the vectors that are searched for together, 32 MB, so that shards are loaded seldom.
QUERY_VALUES = 1 << 22
_BATCH = 2000
_HAIR = 1e-5  # single precision in the search, double in the check


class Graph:
    """A hierarchical navigable small-world graph of unit vectors.

    Each layer holds a random part of the layer below. A search descends from the
    top, and its best finds in one layer are its entries to the next."""

    def __init__(self, x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.x, self.layers = x, layers  # layers from the top: members, and their neighbours as numbers of vectors or -1

    @classmethod
    def build(cls, x: np.ndarray, seed: int = 0) -> Graph:
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(x))) / np.log(NEIGHBOURS)).astype(int)
        graph = cls(x, [])
        for level in range(levels.max(initial=0), -1, -1):
            members = np.flatnonzero(levels >= level)
            links = np.full((len(x), 2 * NEIGHBOURS), -1, np.int32)
            start, size = 0, 2 * NEIGHBOURS
            graph.layers.append((members[:0], links))
            while start < len(members):
                batch = members[start : start + size]
                near = [batch[None].repeat(len(batch), 0)] if len(batch) <= 4 * NEIGHBOURS else [batch[np.argpartition(-(x[batch] @ x[batch].T), 2 * NEIGHBOURS, 1)[:, : 2 * NEIGHBOURS]]]
                if start:
                    near.append(graph.search(x[batch], BEAM)[0])
                links[batch] = graph._choose(batch, np.concatenate(near, 1))
                graph._link_back(links, batch)
                start += len(batch)
                graph.layers[-1] = (members[:start], links)
                size = min(_BATCH // 2, start)
        return graph

    def _choose(self, nodes: np.ndarray, near: np.ndarray, most: int = 2 * NEIGHBOURS) -> np.ndarray:
        """For each node the nearest candidates, skipping at first those nearer to a chosen one than to the node."""
        near = np.where(near == nodes[:, None], -1, near)
        near = -np.sort(-near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        alike = np.where(near >= 0, np.einsum("bcd,bd->bc", self.x[near], self.x[nodes]), -np.inf)
        order = np.argsort(-alike, 1)[:, : 3 * NEIGHBOURS]
        near, alike = np.take_along_axis(near, order, 1), np.take_along_axis(alike, order, 1)
        between = np.matmul(self.x[near], self.x[near].transpose(0, 2, 1))
        diverse = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            diverse[:, k] = (near[:, k] >= 0) & ~((between[:, k, :k] > alike[:, k, None]) & diverse[:, :k]).any(1) & (diverse[:, :k].sum(1) < NEIGHBOURS)
        rank = np.where(near < 0, 2, np.where(diverse, 0, 1))  # the diverse first, then the nearest
        order = np.argsort(rank, 1, kind="stable")[:, :most]
        chosen = np.take_along_axis(near, order, 1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, batch: np.ndarray) -> None:
        """Let the neighbours of new vectors choose anew among their old and new ones."""
        to, new = links[batch].reshape(-1), np.repeat(batch, links.shape[1])
        new, to = new[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        to, new = to[order], new[order]
        nodes, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        for low in range(0, int(counts.max(initial=0)), 2 * NEIGHBOURS):  # popular vectors choose several times
            own = (place >= low) & (place < low + 2 * NEIGHBOURS)
            some = np.flatnonzero(counts > low)
            offered = np.full((len(some), 2 * NEIGHBOURS), -1, np.int64)
            offered[np.searchsorted(nodes[some], to[own]), place[own] - low] = new[own]
            for k in range(0, len(some), _BATCH):
                part = nodes[some[k : k + _BATCH]]
                links[part] = self._choose(part, np.concatenate([links[part], offered[k : k + _BATCH]], 1))

    def search(self, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each query and their cosines, -1 where there are fewer."""
        entry = None
        for k, (members, links) in enumerate(self.layers):
            if not len(members):
                continue
            last = k == len(self.layers) - 1
            start = members[: 4 * NEIGHBOURS][None].repeat(len(q), 0) if entry is None else entry
            entry, alike = self._layer(q, links, start, beam if last else min(beam, NEIGHBOURS))
        return entry, alike

    def _layer(self, q: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        found, alike = np.full((len(q), beam), -1, np.int64), np.full((len(q), beam), -np.inf, np.float32)
        open_ = np.zeros((len(q), beam), bool)
        rows, new = np.arange(len(q)), start
        while len(rows):
            known = (new[:, :, None] == found[rows][:, None, :]).any(2) | (new < 0)
            near = np.where(known, -np.inf, np.einsum("bcd,bd->bc", self.x[new], q[rows]))
            known |= near <= alike[rows].min(1, keepdims=True)  # equally near ones would take each other's place for ever
            near[known] = -np.inf
            ids = np.concatenate([found[rows], new], 1)
            both = np.concatenate([alike[rows], near], 1)
            fresh = np.concatenate([open_[rows], ~known], 1)
            order = np.argpartition(-both, beam - 1, 1)[:, :beam] if both.shape[1] > beam else np.argsort(-both, 1)
            found[rows], alike[rows], open_[rows] = (np.take_along_axis(v, order, 1) for v in (ids, both, fresh))
            waiting = np.where(open_[rows] & np.isfinite(alike[rows]), alike[rows], -np.inf)
            best = waiting.argmax(1)
            going = np.isfinite(waiting[np.arange(len(rows)), best])
            rows, best = rows[going], best[going]
            open_[rows, best] = False
            new = links[found[rows, best]].astype(np.int64)
        found[~np.isfinite(alike)] = -1
        return found, alike

    def within(self, q: np.ndarray, threshold: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of query and vector with a cosine from ``threshold`` on, some at a time. Where all that a beam
        holds lies within it, there may be more, and the query is compared with every vector."""
        wide = [np.arange(len(q) if 4 * beam >= len(self.x) else 0)]
        for k in range(0, len(q) if 4 * beam < len(self.x) else 0, _BATCH):
            found, alike = self.search(q[k : k + _BATCH], beam)
            full = (found >= 0).all(1) & (alike.min(1) >= threshold)
            wide.append(k + np.flatnonzero(full))
            a, b = np.nonzero((alike >= threshold) & (found >= 0) & ~full[:, None])
            yield k + a, found[a, b]
        wide = np.concatenate(wide)
        for k in range(0, len(wide), step := max(1, (1 << 22) // max(1, len(self.x)))):
            part = wide[k : k + step]
            a, b = np.nonzero(q[part] @ self.x.T >= threshold)
            for n in range(0, len(a), 1 << 18):
                yield part[a[n : n + (1 << 18)]], b[n : n + (1 << 18)]

    def audited_beam(self, threshold: float) -> int:
        """The narrowest beam with which copies of a sample, altered about half as far as the threshold
        allows, find the vectors that they are linked with."""
        draw = np.random.default_rng(1)
        q = self.x[draw.permutation(len(self.x))[:AUDITED]]
        noise = draw.normal(size=q.shape)
        noise *= np.sqrt((2 / (1 + threshold)) ** 2 - 1) / np.linalg.norm(noise, axis=1, keepdims=True)
        q = _units(q + noise).astype(np.float32)
        wanted = q @ self.x.T >= threshold
        asked, beam = wanted.any(1), FIRST_BEAM
        while 4 * beam < len(self.x) and asked.any():
            found, _ = self.search(q, beam)
            hits = (np.take_along_axis(wanted, np.maximum(found, 0), 1) & (found >= 0)).sum(1)[asked]
            most = np.minimum(wanted.sum(1), beam)[asked]
            if min((hits / most).mean(), hits.sum() / most.sum()) >= RECALL:  # neither large groups nor small ones hide misses of the others
                break
            beam *= 2
        return beam


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _store(folder: str, threshold: float, shard: pa.Table) -> pa.Table:
    """Build the graph of a shard and write it as a file; gives its name and number of dimensions."""
    x = _units(_matrix(shard["embedding"]))
    graph = Graph.build(x.astype(np.float32))
    out = io.BytesIO()
    layers = {f"{kind}{k}": v for k, layer in enumerate(graph.layers) for kind, v in zip(("members", "links"), layer)}
    np.savez(out, x=x, rep=shard["rep"].to_numpy(), copies=shard["copies"].to_numpy(), beam=graph.audited_beam(threshold), depth=len(graph.layers), **layers)
    files, root = FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.npz"
    with files.open_output_stream(f"{root}/{name}") as f:
        f.write(out.getbuffer())
    return pa.table({"file": [name], "dims": pa.array([x.shape[1]], pa.int32())})


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches`` (embedding) in tables of about ``QUERY_VALUES`` numbers."""
    held, values = [], 0
    for batch in batches:
        held.append(batch)
        values += len(batch["embedding"].flatten())
        if values >= QUERY_VALUES:
            yield pa.Table.from_batches(held)
            held, values = [], 0
    if held:
        yield pa.Table.from_batches(held)


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) with a cosine of at least ``threshold``.

    Gives vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether it is the vector's own). Equal
    vectors are searched once and counted each. A vector that is null, empty, zero or
    holds null or non-finite components links with nothing, nor do vectors of
    different length. Repeated rows count as vectors of their own; other columns
    are ignored. Links are found with the audited recall, and none is false."""
    vectors = vectors.select("vec_id", "embedding")
    x = F.col("embedding")
    usable = F.coalesce(F.size(x) > 0, F.lit(False)) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    classes = written(
        vectors.where(F.coalesce(usable, F.lit(False))).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vector-classes"
    )
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vector-graphs")
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root)
    shards = max(LEAST_SHARDS, -(-classes.count() // SHARD_VECTORS))
    keyed = classes.withColumn("shard", F.pmod(F.xxhash64("rep"), F.lit(shards))).withColumn("dims", F.size("embedding"))
    graphs = written(keyed.groupBy("shard", "dims").applyInArrow(lambda t: _store(folder, threshold, t), "file string, dims int"), "vector-graph-files").collect()  # a row per shard
    names = sorted((r.dims, r.file) for r in graphs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for table in _gathered(batches):
            for dims in np.unique(table["dims"].to_numpy()):
                own = table.filter(pa.compute.equal(table["dims"], dims))
                q, rep, copies = _units(_matrix(own["embedding"])), own["rep"].to_numpy(), own["copies"].to_numpy()
                links, ends = copies - 1, []
                for name in (f for d, f in names if d == dims):
                    with files.open_input_file(f"{root}/{name}") as f:
                        shard = np.load(io.BytesIO(f.read()))
                    graph = Graph(shard["x"].astype(np.float32), [(shard[f"members{k}"], shard[f"links{k}"]) for k in range(int(shard["depth"]))])
                    x, other, others = shard["x"], shard["rep"], shard["copies"]
                    for a, b in graph.within(q.astype(np.float32), threshold - _HAIR, int(shard["beam"])):
                        true = (rep[a] != other[b]) & (np.einsum("ij,ij->i", q[a], x[b]) >= threshold)
                        a, b = a[true], b[true]
                        links = links + np.bincount(a, others[b], len(q)).astype(np.int64)
                        ends.append(united(rep[a], other[b]))
                a, b = (np.concatenate([e[k] for e in ends]) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([rep, a])), pa.array(np.concatenate([rep, b])), pa.array(np.concatenate([links, np.full(len(a), -1)]))], ["a", "b", "links"])

    found = written(spread(keyed.drop("shard"), ["rep"]).mapInArrow(find, "a long, b long, links long"), "vector-links")
    groups = connected_components(found.where("links = -1").select("a", "b"))
    counted = found.where("links >= 0").select(F.col("a").alias("rep"), "links").join(groups, F.col("rep") == F.col("node"), "left")
    named = classes.join(counted, "rep").select("embedding", "links", F.coalesce("component", "rep").alias("component_id"))
    return vectors.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.col("component_id").isNull()).alias("kept"),
    )
