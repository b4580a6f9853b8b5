"""Near-duplicate groups: MinHash signatures, banding, verified links, connected components.

Documents with equal shingle sets are first taken together by a digest of the set, so
a page copied a million times is compared once.  For the rest, many universal hash
functions each keep the minimum over a document's shingles; documents that agree on
all minima of a band are candidates.

A bucket of n documents is not turned into n * n pairs.  One of them, another in each
band, is compared with all others, which links most.  What a bucket then still holds
outside its main group is compared with the rest of the bucket, in blocks of bounded
size and by signature first, so no link is lost.  Links count only after both full
shingle sets were compared.  Groups form by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize

BANDS, ROWS = 28, 4  # at a similarity of 0.8 all bands miss a pair once in 2.6 million
LEAST_EQUAL = 67  # of the 112 minima; a pair at 0.8 has fewer in common less than once in a million
BLOCK = 1000


class WordHashes(dict):
    """64-bit hashes of words, computed on first use; forgets all once it holds ``most`` words."""

    def __init__(self, most: int = 1 << 20):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, A-Z lowered; a shorter text is one run."""
    words = text.lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(width, len(h))
    if not n:
        return h
    run = np.zeros(len(h) - n + 1, np.uint64)
    for i in range(n):
        run = (run ^ h[i:i + len(run)]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
    return np.unique(run)


def _signatures(docs: DataFrame, width: int, seed: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, its minima (16 bits of each) and one hash for each band."""
    count = BANDS * ROWS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, hashes = np.random.default_rng(seed), WordHashes()
        factor = rng.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        offset = rng.integers(0, 1 << 32, (count, 1), np.uint32)
        for batch in batches:
            sizes, digests, minima, bands = [], [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = shingle_set(text or b"", width, hashes)
                short = (found >> np.uint64(32)).astype(np.uint32)
                low = np.full(count, np.iinfo(np.uint32).max, np.uint32)
                for at in range(0, len(short), 1024):  # a long text takes no more memory than a short one
                    low = np.minimum(low, (factor * short[at:at + 1024] + offset).min(axis=1))
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                minima.append(low.astype("<u2").tobytes())
                whole = low.tobytes()
                bands.append([xxhash.xxh3_64_intdigest(whole[i:i + 4 * ROWS]) - (1 << 63)
                              for i in range(0, len(whole), 4 * ROWS)] if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(minima, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "minima", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, digest binary, minima binary, bands array<bigint>")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have a similarity of at least ``percent`` in a hundred."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(check, "a bigint, b bigint"))


def _across_groups(members: DataFrame, groups: DataFrame, classes: DataFrame, sets: DataFrame,
                   percent: int) -> DataFrame:
    """Links between documents that share a bucket but not yet a group.

    The documents outside a bucket's main group meet all documents of the bucket in
    blocks of at most about ``BLOCK`` by ``BLOCK``.  A pair is compared only in the first
    band that it shares.
    """
    placed = materialize(members.join(groups, "node", "left")
                         .withColumn("component", F.coalesce("component", "node")), "placed")
    sizes = placed.groupBy("band", "hash", "component").agg(F.count("*").alias("n"))
    mixed = materialize(sizes.groupBy("band", "hash").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("others")).where("others > 0"), "mixed")
    here = placed.join(mixed, ["band", "hash"])
    part = F.xxhash64("node")
    rows, columns = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("others", "n"))
    left = (here.where("component <> main").withColumn("row", F.pmod(part, rows).cast("int"))
            .withColumn("column", F.explode(F.sequence(F.lit(0), columns - 1))).withColumn("left", F.lit(True)))
    right = (here.withColumn("column", F.pmod(part, columns).cast("int"))
             .withColumn("row", F.explode(F.sequence(F.lit(0), rows - 1))).withColumn("left", F.lit(False)))
    block = F.concat_ws(":", "band", "hash", "row", "column").alias("block")
    cells = left.unionByName(right).select(block, "band", "node", "component", "left").join(
        classes.select("node", "minima", "bands"), "node")

    def compare(cell: pa.Table) -> pa.Table:
        """The documents that have a likely partner in the cell, with those partners."""
        side = np.array(cell["left"].to_pylist(), bool)
        node, group = cell["node"].to_numpy(), cell["component"].to_numpy()
        minima = np.frombuffer(b"".join(cell["minima"].to_pylist()), "<u2").reshape(len(node), -1)
        bands = np.array(cell["bands"].to_pylist(), np.int64)
        band, r = cell["band"][0].as_py(), np.flatnonzero(~side)
        found, asked = {}, set()
        for i in np.flatnonzero(side):
            at = r[group[r] != group[i]]
            at = at[(minima[at] == minima[i]).sum(axis=1) >= LEAST_EQUAL]
            at = at[~(bands[at, :band] == bands[i, :band]).any(axis=1)]
            if len(at):
                found[int(node[i])] = node[at].tolist()
                asked.update(found[int(node[i])])
        out = [*found, *(asked - found.keys())]
        return pa.table({"block": pa.array([cell["block"][0].as_py()] * len(out), pa.string()),
                         "node": pa.array(out, pa.int64()),
                         "partners": pa.array([found.get(x, []) for x in out], pa.list_(pa.int64()))})

    def confirm(cell: pa.Table) -> pa.Table:
        held = {n: np.frombuffer(s, np.uint64) for n, s in zip(cell["node"].to_pylist(), cell["shingles"].to_pylist())}
        links = [(a, b) for a, partners in zip(cell["node"].to_pylist(), cell["partners"].to_pylist())
                 for b in partners if _similar(held[a], held[b], percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    likely = materialize(cells.groupBy("block").applyInArrow(
        compare, "block string, node bigint, partners array<bigint>"), "likely")
    return likely.join(sets, "node").groupBy("block").applyInArrow(confirm, "a bigint, b bigint")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for links (a, b) between integers.

    Large-star links every larger neighbour of a node to the smallest node around it,
    small-star does so for the smaller neighbours; both only need minima and joins.
    Null ends, loops and repeated links change nothing.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        least = materialize(least, "components")  # a plain table to join, so that a hot node's links can be split
        moved = both.where("b > a" if large else "b < a").join(least, "a")
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not large:
            out = out.unionByName(least.select("a", F.col("least").alias("b")))
        return out.where("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = materialize(star(star(edges, True), False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, seed: int = 11) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text; other columns are ignored).

    Documents are linked when their sets of distinct ``width``-word shingles (A-Z lowered,
    words between ASCII white space) have a similarity of at least ``percent`` in a hundred.
    A text of fewer words is one shingle.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (doc_id = component_id).  Null, empty
    and blank texts have no shingles and no links.  Rows with the same doc_id count as
    one node, and each gives a row.
    """
    signed = materialize(_signatures(docs, width, seed), "signatures")
    classes = materialize(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("minima").alias("minima"), F.first("bands").alias("bands")), "set-classes")
    banded = classes.select("node", F.posexplode("bands").alias("band", "hash"))
    pivots = banded.groupBy("band", "hash").agg(
        F.min_by("node", F.xxhash64("node", "band")).alias("pivot"), F.count("*").alias("size"))
    members = materialize(banded.join(materialize(pivots.where("size > 1"), "buckets"), ["band", "hash"])
                          .select("band", "hash", "node", "pivot"), "members")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(t or b"", width, hashes).tobytes() for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["node", "shingles"])

    candidates = members.select(F.col("node").alias("doc_id")).distinct()
    sets = materialize(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
                       .mapInArrow(sets_of, "node bigint, shingles binary").dropDuplicates(["node"]), "shingle-sets")
    pairs = members.where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    links = materialize(_verified(pairs, sets, percent), "links")
    groups = connected_components(links)
    more = materialize(_across_groups(members.drop("pivot"), groups, classes, sets, percent), "links")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = materialize(classes.select("digest", "node").join(groups, "node", "left")
                        .select("digest", F.coalesce("component", "node").alias("component")), "named-classes")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
