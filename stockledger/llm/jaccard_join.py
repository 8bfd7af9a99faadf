"""Groups of documents whose sets of word shingles have a Jaccard similarity of at least
``SIMILAR`` percent, joined through trees of count vectors.

A set's shingles are hashed into ``GROUPS`` groups. Its counts per group are a point, and
two sets share at most the sum of the smaller counts. A tree of bounding boxes over these
points leaves few pairs that may be similar enough; those are verified with the sets.

One tree can't hold a corpus, so documents first meet in clusters. Each set offers its
rarest shingles, as many as a similar set can't do without, and sets that share one fall in
one cluster. Which shingles are rare comes from counts over all documents in a fixed number
of cells; any order is right, a good one keeps common passages from joining clusters.
Equal sets are one point from the start. Clusters with many sets are cut into parts that all
hold the same first set. What joins it in any part is one group; only sets that don't are
compared with the other parts.

A set's 64-bit fingerprint stands for it, and 64-bit hashes for shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.llm.texts import annotate, mixed, slices, utf8, word_hashes, word_spans
from stockledger.sources.tables import cut_lineage

SIMILAR = 75
SHINGLE = 5
GROUPS = 256
FINE = 4096
#: Shingles from which a set has the finer groups too.
LARGE = 1500
CELLS = 1 << 18
LEAF = 16
PART_SETS = 1024
MEETING_SETS = 4096
#: Rows of meetings that are searched in one call.
BUNDLE_ROWS = 8192
PART_BYTES = 16 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, ends = utf8(texts)
    data = _LOWER[data]
    starts, stops, first = word_spans(data, ends)
    words = word_hashes(data, starts, stops)
    runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        runs = (runs ^ words[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    runs = mixed(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            own = np.sort(runs[a : b - SHINGLE + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mixed((word ^ whole)[None])[0]
            out.append(np.full(int(b > a), whole, np.uint64))
    return out


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mixed(np.add.reduce(mixed(shingles + np.uint64(len(shingles))), keepdims=True))[0].astype(np.int64))


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    place = np.searchsorted(a, b)
    common = int((a[np.minimum(place, len(a) - 1)] == b).sum())
    return 100 * common >= SIMILAR * (len(a) + len(b) - common)


def counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall in each group, in the smallest type that holds them. A large
    set has ``FINE`` groups, each of which is part of one of the ``GROUPS``."""
    n = GROUPS if len(shingles) <= LARGE else FINE
    found = np.bincount((shingles % np.uint64(n)).astype(np.int64), minlength=n)
    return found.astype(np.min_scalar_type(found.max()))


def _unpacked(points: list[bytes]) -> list[np.ndarray]:
    kinds = {n * np.dtype(kind).itemsize: kind for n in (GROUPS, FINE) for kind in (np.uint8, np.uint16, np.uint32)}
    return [np.frombuffer(p, kinds[len(p)]) for p in points]


def _coarse(points: list[np.ndarray]) -> np.ndarray:
    return np.stack([p.reshape(-1, GROUPS).sum(0, dtype=np.int32) for p in points])


def _enough(common: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Whether sets of ``total`` shingles that share at most ``common`` may be similar."""
    return (100 + SIMILAR) * common >= SIMILAR * total


class CountTree:
    """Boxes over count vectors, packed ``LEAF`` to a box, level by level."""

    def __init__(self, points: list[np.ndarray]) -> None:
        self.fine = points
        self.points = _coarse(points)
        self.sizes = self.points.sum(1)
        self.order = np.lexsort((*self.points.T[:4], self.sizes))
        tops, least = self.points[self.order], self.sizes[self.order]
        self.levels = [(tops, least)]
        while len(tops) > LEAF:
            heads = np.arange(0, len(tops), LEAF)
            tops, least = np.maximum.reduceat(tops, heads), np.minimum.reduceat(least, heads)
            self.levels.append((tops, least))

    def near(self, row: int) -> np.ndarray:
        """Rows of the sets that may be similar to that of ``row``."""
        point, size = self.points[row], self.sizes[row]
        rows = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, least = self.levels[depth]
            rows = rows[rows < len(tops)]
            rows = rows[_enough(np.minimum(tops[rows], point).sum(1), size + least[rows])]
            if depth:
                rows = (rows[:, None] * LEAF + np.arange(LEAF)).ravel()
        rows = self.order[rows]
        return rows if len(self.fine[row]) == GROUPS else rows[[self.close(row, other) for other in rows]]

    def close(self, a: int, b: int) -> bool:
        """The same bound from the finer groups, where both sets have them."""
        x, y = self.fine[a], self.fine[b]
        return len(x) != len(y) or bool(_enough(np.minimum(x, y).sum(dtype=np.int64), self.sizes[a] + self.sizes[b]))


def merged(
    points: list[np.ndarray], group: np.ndarray, asking: np.ndarray, similar: Callable[[int, int], bool] = lambda a, b: True
) -> np.ndarray:
    """Merge the groups of sets whose counts allow enough in common and that are ``similar``.
    ``group`` has a group's number for each set; only pairs with a set of ``asking`` are
    compared, and none within a group."""
    tree, parent = CountTree(points), np.arange(group.max(initial=-1) + 1)

    def roots(of: np.ndarray) -> np.ndarray:
        while not np.array_equal(parent[of], of):
            of = parent[of]
        return of

    for row in np.flatnonzero(asking):
        rows = tree.near(row)
        while len(rows):
            own = roots(group[row : row + 1])[0]
            rows = rows[roots(group[rows]) != own]
            if len(rows):
                if similar(row, rows[0]):
                    a, b = sorted((own, roots(group[rows[:1]])[0]))
                    parent[b] = a
                rows = rows[1:]
    return roots(group)


def linked(sets: list[np.ndarray], group: np.ndarray, asking: np.ndarray) -> np.ndarray:
    """``merged`` for sets, each pair verified."""
    return merged([counts(s) for s in sets], group, asking, lambda a, b: _similar(sets[a], sets[b]))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, for every node of ``links`` (a, b)."""
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        offers = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("offer"))
        nearer = labels.join(offers, labels.node == offers.a).select("node", "label", F.least("label", "offer").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("label").alias("jump"))
        step = cut_lineage(nearer.join(jump, "new").select("node", "label", F.least("new", "jump").alias("next")))
        if step.where(F.col("next") < F.col("label")).limit(1).count() == 0:
            return labels
        labels = step.select("node", F.col("next").alias("label"))


def _fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, and the set's fingerprint ``node`` and counts ``point`` (null if
    empty)."""

    def work(texts: pa.Array) -> list:
        sets = shingle_sets(texts)
        return [
            pa.array(map(len, sets), pa.int64()),
            pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([counts(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        ]

    return annotate(docs, "text", {"n_shingles": T.LongType(), "node": T.LongType(), "point": T.BinaryType()}, work, ["doc_id"])


def _cell_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall in each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for own in shingle_sets(part.column("text")):
                    total += np.bincount((own >> np.uint64(46)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    rows = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[rows.cell] = rows.n
    return counts


def _meetings(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """Which sets meet: ``node`` and ``meeting`` for those that share one of the rare shingles
    each must offer, with the meeting's ``size`` and ``first`` node. Shingles shared by the
    same sets are one meeting."""
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                keys, nodes = [], {}
                for own in shingle_sets(part.column("text")):
                    node = _fingerprint(own) if len(own) else None
                    if node is not None and node not in nodes:
                        rare = np.argsort(counts[(own >> np.uint64(46)).astype(np.int64)], kind="stable")
                        nodes[node] = len(own) - ceil(SIMILAR * len(own) / 100) + 1
                        keys.append(own[rare[: nodes[node]]])
                if keys:
                    offered = np.concatenate(keys).view(np.int64)
                    own_nodes = np.repeat(np.array(list(nodes), np.int64), list(nodes.values()))
                    yield pa.RecordBatch.from_arrays([pa.array(offered), pa.array(own_nodes)], ["key", "b"])

    offers = texts.select("text").mapInArrow(offer, "key long, b long")
    key = Window.partitionBy("key")
    met = offers.select(
        F.col("b").alias("node"), F.min("b").over(key).alias("first"), F.count("*").over(key).alias("size"),
        F.sum(F.shiftright(F.xxhash64("b"), 24)).over(key).alias("meeting"))
    return met.where(F.col("size") > 1).distinct()


def _candidates(meetings: DataFrame, points: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets of a meeting whose counts allow enough in common. A
    meeting too large for one tree is linked whole."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["meeting", "first", "size", "node"])
        nodes, points = rows.node.to_numpy(), _unpacked(rows.point.tolist())
        keys = rows[["meeting", "first", "size"]].to_numpy()
        heads = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        sizes = np.diff(np.append(heads, len(rows)))
        coarse = _coarse(points)
        pairs = heads[sizes == 2]
        apart = ~_enough(np.minimum(coarse[pairs], coarse[pairs + 1]).sum(1), coarse[pairs].sum(1) + coarse[pairs + 1].sum(1))
        far = set(pairs[apart].tolist())
        first, second = [nodes[:0]], [nodes[:0]]
        for head, size in zip(heads, sizes, strict=True):
            if size < 2 or head in far:
                continue
            own = nodes[head : head + size]
            first.append(own[merged(points[head : head + size], np.arange(size), np.ones(size, bool))])
            second.append(own)
        return pd.DataFrame({"a": np.concatenate(first), "b": np.concatenate(second)})

    bundles = 1 + meetings.count() // BUNDLE_ROWS
    small = meetings.where(F.col("size") <= MEETING_SETS).join(points, "node")
    large = meetings.where(F.col("size") > MEETING_SETS).select(F.col("first").alias("a"), F.col("node").alias("b"))
    bundle = F.pmod(F.xxhash64("meeting"), F.lit(bundles))
    found = small.groupBy(bundle.alias("bundle")).applyInPandas(search, "a long, b long")
    return found.unionByName(large).where(F.col("a") != F.col("b")).distinct()


def _parts(members: DataFrame) -> DataFrame:
    """``members`` (cluster, node, n_shingles) with ``parts``, how many its cluster is cut
    into, and ``part``. A cluster's first set is in all of them."""
    cut = F.ceil(F.greatest(F.count("*") / PART_SETS, 8 * F.sum("n_shingles") / PART_BYTES)).cast("int")
    sized = members.join(members.groupBy("cluster").agg(cut.alias("parts")), "cluster")
    own = F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    return sized.withColumn("part", F.explode(F.when(F.col("node") == F.col("cluster"), every).otherwise(own)))


def _sets(rows: pd.DataFrame) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """One row for each set, and the sets. A row whose id has several texts counts with
    the text that its fingerprint is of."""
    kept: dict[int, tuple[int, np.ndarray]] = {}
    for place, (node, text) in enumerate(zip(rows.node.tolist(), rows.text, strict=True)):
        own = shingle_sets(pa.array([text], pa.string()))[0]
        if node not in kept and len(own) and _fingerprint(own) == node:
            kept[node] = place, own
    return rows.iloc[[place for place, _ in kept.values()]], [own for _, own in kept.values()]


def _join_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Each set of a part with ``root``, the smallest fingerprint of its group."""
    rows, sets = _sets(rows.sort_values("node"))
    root = linked(sets, np.arange(len(sets)), np.ones(len(sets), bool)) if sets else []
    nodes = rows.node.to_numpy()
    return pd.DataFrame({"cluster": rows.cluster, "parts": rows.parts, "part": rows.part, "node": nodes, "root": nodes[root]})


def _join_across(key: tuple, held: pd.DataFrame, strays: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) between groups, of sets of one part with strays of others."""
    rows, sets = _sets(pd.concat([held.assign(asks=False), strays.assign(asks=True)], ignore_index=True))
    if not rows.asks.any():
        return pd.DataFrame({"a": [], "b": []})
    roots, group = np.unique(rows.root.to_numpy(), return_inverse=True)
    merged = roots[linked(sets, group, rows.asks.to_numpy())]
    links = pd.DataFrame({"a": merged, "b": rows.root.to_numpy()})
    return links[links.a != links.b].drop_duplicates()


def _joined(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``root``, one node of its group, for each of ``members`` (cluster, node,
    doc_id, n_shingles)."""
    texts = docs.select("doc_id", "text")
    dealt = texts.join(_parts(members).drop("n_shingles"), "doc_id")
    first = cut_lineage(dealt.groupBy("cluster", "part").applyInPandas(_join_part, "cluster long, parts int, part int, node long, root long"))
    roots = first.where((F.col("parts") == 1) | (F.col("node") != F.col("cluster")) | (F.col("part") == 0))
    stray = (F.col("parts") > 1) & (F.col("root") != F.col("cluster"))
    counts = cut_lineage(roots.where(stray).groupBy("cluster").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("chunks")))
    if counts.limit(1).count() == 0:
        return roots.select("node", "root")
    open_sets = texts.join(roots.join(counts, "cluster").join(members.select("node", "doc_id"), "node"), "doc_id")
    held = open_sets.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    other = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    strays = open_sets.where(stray).withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    strays = strays.withColumn("part", F.explode(other))
    strays = strays.toDF(*strays.columns)  # own column identities, for the two sides of the cogroup
    keys = ["cluster", "part", "chunk"]
    links = cut_lineage(held.groupBy(keys).cogroup(strays.groupBy(keys)).applyInPandas(_join_across, "a long, b long"))
    merged = components(links).select(F.col("node").alias("root"), "label")
    return roots.join(merged, "root", "left").select("node", F.coalesce("label", "root").alias("root"))


def groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links reach) for each row
    of ``docs`` (doc_id, text).

    Null texts and texts without words have no shingles and link with nothing. A row with
    a null doc_id links with nothing either, and its component is null.
    """
    prints = cut_lineage(_fingerprints(docs))
    known = docs.where(F.col("doc_id").isNotNull())
    firsts = cut_lineage(
        prints.where(F.col("node").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("point").alias("point")))
    meetings = cut_lineage(_meetings(known, _cell_counts(known)))
    near = components(_candidates(meetings, firsts.select("node", "point")))
    clusters, firsts = near.withColumnRenamed("label", "cluster"), firsts.drop("point")
    roots = cut_lineage(_joined(known, clusters.join(firsts, "node")))
    ids = roots.join(firsts, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = firsts.join(roots.join(ids, "root"), "node", "left").select(
        "node", F.coalesce("component_id", "doc_id").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return prints.drop("point").join(named, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))
