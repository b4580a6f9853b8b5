"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by exact k-means.  Its work is cut by metric trees over the parts of
a block of vectors.  A tree is built from the middle outwards: a block is split into about
the square root of its size in anchors, each owning the points nearest to it; anchors that
are still large are split again, and neighbouring balls are joined upwards to one root.
Every ball keeps the sum and count of its points.  The entries that may be nearest to some
point of a ball are passed down to the balls inside; where only one is left, the whole ball
goes to that entry by its stored sum, without a look at the points.

Trees are written once and used in every round.  Blocks are stretches of a task's rows, so
equal vectors may fill any number of blocks.  Only codebooks and their sums, whose size does
not depend on the data, reach the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

BLOCK_ROWS = 4096
LEAF_POINTS = 256
SCALE = 256  # a component becomes floor(SCALE * x)
LARGEST = 1 << 13  # components beyond this count as not finite; squares stay exact below it

_TREES = ("ids array<bigint>, labels array<bigint>, points array<int>, order array<int>, part array<int>, lo array<int>, "
          "hi array<int>, left array<int>, right array<int>, sums array<bigint>, radius array<double>")


class Ball:
    """Points of a tree: their rows, sum and radius around the mean, and the two balls inside, if any."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, inside: tuple[Ball, ...] = ()):
        own = points[rows]
        self.rows, self.inside, self.sum = rows, inside, own.sum(axis=0)
        self.centre = self.sum / len(rows)
        self.radius = math.sqrt(((own - self.centre) ** 2).sum(axis=1).max())


def anchors(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split ``rows`` among about the square root of their number in anchors, each with the points nearest to it."""
    own = points[rows].astype(np.float64)
    pivots = own[:1]
    away, owner = np.sqrt(((own - own[0]) ** 2).sum(axis=1)), np.zeros(len(rows), np.int64)
    while len(pivots) ** 2 < len(rows) and away.max() > 0:
        new = own[away.argmax()]  # the farthest point of the widest anchor
        gap = np.sqrt(((pivots - new) ** 2).sum(axis=1))
        near = np.flatnonzero(away > gap[owner] / 2)  # no other point can be closer to the new anchor
        to_new = np.sqrt(((own[near] - new) ** 2).sum(axis=1))
        won = to_new < away[near]
        away[near[won]], owner[near[won]] = to_new[won], len(pivots)
        pivots = np.vstack([pivots, new])
    order = np.argsort(owner, kind="stable")
    cuts = np.flatnonzero(np.diff(owner[order])) + 1
    return np.split(rows[order], cuts)


def tree(points: np.ndarray, rows: np.ndarray) -> Ball:
    """The metric tree of ``rows``, built from its anchors inwards and outwards."""
    groups = anchors(points, rows) if len(rows) > LEAF_POINTS else [rows]
    if len(groups) == 1:
        return Ball(points, rows)
    balls = [tree(points, g) for g in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    width = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii  # of a ball around two
    np.fill_diagonal(width, np.inf)
    for _ in range(len(balls) - 1):
        i, j = np.unravel_index(width.argmin(), width.shape)
        balls[i] = Ball(points, np.concatenate([balls[i].rows, balls[j].rows]), (balls[i], balls[j]))
        centres[i], radii[i] = balls[i].centre, balls[i].radius
        gone = np.isinf(width[i])
        gone[j] = True
        width[j], width[:, j] = np.inf, np.inf
        around = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1)) + radii + radii[i]
        width[i] = width[:, i] = np.where(gone, np.inf, around)
    return balls[i]


def forest(cells: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """One tree for each part position of a block of vectors, as arrays over all their balls; the roots come first."""
    n, width = len(cells), cells.shape[1] // parts
    points = np.ascontiguousarray(cells.reshape(n, parts, width).swapaxes(0, 1)).reshape(-1, width)
    balls = [tree(points, np.arange(p * n, (p + 1) * n)) for p in range(parts)]
    part, lo, left, order = list(range(parts)), [p * n for p in range(parts)], [], []
    for at, ball in enumerate(balls):  # grows as it goes
        left.append(len(balls) if ball.inside else -1)
        if not ball.inside:
            order.append((lo[at], ball.rows))
        for inner in ball.inside:
            lo.append(lo[at] if inner is ball.inside[0] else lo[at] + len(ball.inside[0].rows))
            part.append(part[at])
            balls.append(inner)
    lo, left = np.array(lo), np.array(left)
    return {"points": points.ravel(), "order": np.concatenate([rows for _, rows in sorted(order, key=lambda x: x[0])]),
            "part": np.array(part), "lo": lo, "hi": lo + [len(b.rows) for b in balls], "left": left,
            "right": np.where(left < 0, -1, left + 1), "sums": np.concatenate([b.sum for b in balls]),
            "radius": np.array([b.radius for b in balls])}


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own list of entries; exact for whole numbers."""
    return ((points ** 2).sum(axis=1)[:, None] - 2 * np.einsum("pw,pew->pe", points, entries)
            + (entries ** 2).sum(axis=2))


def assign(trees: dict[str, np.ndarray], books: np.ndarray, sums: np.ndarray, counts: np.ndarray,
           nearest: np.ndarray | None = None) -> None:
    """Give every point to its nearest entry, ties to the lower one: add to ``sums`` and ``counts``, and fill ``nearest``.

    ``books`` holds the entries by part position.  Balls go down level by level with the
    entries that are still possible in them.
    """
    parts, width = books.shape[0], books.shape[2]
    points, ball_sums = trees["points"].reshape(-1, width), trees["sums"].reshape(-1, width)
    size = trees["hi"] - trees["lo"]
    equal = (books[:, :, None] == books[:, None]).all(axis=3)
    ball = np.arange(parts)
    possible = ~np.tril(equal, -1).any(axis=2)  # an entry equal to a lower one never gets a point
    while len(ball):
        entries, part = books[trees["part"][ball]].astype(np.float64), trees["part"][ball]
        away = distances(ball_sums[ball] / size[ball, None], entries)
        best = np.where(possible, away, np.inf).argmin(axis=1)
        own = np.arange(len(ball))
        apart = np.sqrt(((entries - entries[own, best][:, None]) ** 2).sum(axis=2))
        least = away[own, best][:, None]
        # Points of the ball lie on the near side of the plane halfway between the two entries.
        lost = away - least > 2 * trees["radius"][ball][:, None] * apart + 1e-9 * (away + least) + 1e-6
        possible = possible & ~lost
        whole = possible.sum(axis=1) == 1
        np.add.at(sums, (part[whole], best[whole]), ball_sums[ball[whole]])
        np.add.at(counts, (part[whole], best[whole]), size[ball[whole]])
        if nearest is not None:
            for b, e in zip(ball[whole], best[whole]):
                nearest[trees["order"][trees["lo"][b]:trees["hi"][b]]] = e
        leaf = ~whole & (trees["left"][ball] < 0)
        for b, p, allowed in zip(ball[leaf], part[leaf], possible[leaf]):
            rows, open_to = trees["order"][trees["lo"][b]:trees["hi"][b]], np.flatnonzero(allowed)
            own_points, left = points[rows].astype(np.float64), books[p, open_to].astype(np.float64)
            got = open_to[((left ** 2).sum(axis=1) - 2 * own_points @ left.T).argmin(axis=1)]
            np.add.at(sums[p], got, points[rows])
            counts[p] += np.bincount(got, minlength=books.shape[1])
            if nearest is not None:
                nearest[rows] = got
        down = ~whole & ~leaf
        ball = np.concatenate([trees["left"][ball[down]], trees["right"][ball[down]]])
        possible = np.concatenate([possible[down], possible[down]])


def blocks_with_trees(cells: DataFrame, parts: int) -> DataFrame:
    """Write blocks of rows (id, label, cells) with the trees over their parts."""
    names = [x.split()[0] for x in _TREES.split(", ")][2:]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                matrix = rows["cells"].flatten().to_numpy().reshape(len(rows), -1).astype(np.int64)
                trees = forest(matrix, parts)
                kinds = {"sums": pa.int64(), "radius": pa.float64()}
                columns = [rows["id"], rows["label"], *(pa.array(trees[x], kinds.get(x, pa.int32())) for x in names)]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
                                                  for c in columns], ["ids", "labels", *names])

    return materialize(cells.mapInArrow(build, _TREES), "vector-trees")


def read_trees(batch: pa.RecordBatch, at: int) -> dict[str, np.ndarray]:
    return {name: batch[name][at].values.to_numpy() for name in batch.schema.names if name not in ("ids", "labels")}


def refit(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of the parts nearest to it, rounded down; an unused one stays."""
    parts, entries, width = books.shape
    names = [f"sum_{k}" for k in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for at in range(len(batch)):
                assign(read_trees(batch, at), books, sums, counts)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (part, entry, counts[part, entry], *sums[part, entry].T)],
                                         ["part", "entry", "n", *names])

    found = (blocks.drop("ids", "labels").mapInArrow(add, "part bigint, entry bigint, n bigint, " + ", ".join(f"{x} bigint" for x in names))
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(x).alias(x) for x in names)))
    books = books.copy()
    for row in found.collect():  # one row for each entry of a codebook at most
        books[row.part, row.entry] = [row[x] // row.n for x in names]
    return books


def vector_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Code every vector of ``vectors`` (vec_id, embedding, label) by its parts' nearest codebook entries.

    Returns vec_id, code (two hex digits for each part), error (squared distance to the
    coded vector), label_error (errors summed over equal labels, nulls together) and
    codebooks_sha256 (a digest of all entries).  Codebooks start as the vectors with the
    smallest ids.

    Left out are null vectors, those with null, non-finite or very large components, and
    those whose length is not the most frequent one.  A length that ``parts`` does not
    divide is filled up with zeros.  Repeated rows each give a row; null ids come last in
    order.  An empty table gives an empty result; other columns are ignored.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    kept = vectors.select("vec_id", "embedding", F.col("label").cast("bigint").alias("label")).where(
        F.col("embedding").isNotNull() & (F.size("embedding") > 0) & sound)
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else parts
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    padding = F.array_repeat(F.lit(0), -length % parts)
    cells = kept.where(F.size("embedding") == length).select(F.col("vec_id").alias("id"), "label",
                                                            F.concat(whole, padding).alias("cells"))
    first = cells.orderBy(F.col("id").asc_nulls_last(), "cells").limit(entries).select("cells").collect()
    books = np.array([r.cells for r in first], np.int64).reshape(len(first), parts, -(-length // parts)).swapaxes(0, 1)
    blocks = blocks_with_trees(cells, parts)
    for _ in range(rounds if first else 0):
        books = refit(blocks, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                trees, ids = read_trees(batch, at), batch["ids"][at].values
                nearest = np.empty(parts * len(ids), np.int64)
                assign(trees, books, np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64), nearest)
                nearest = nearest.reshape(parts, -1)
                points = trees["points"].reshape(parts, len(ids), -1).astype(np.int64)
                error = ((points - books[np.arange(parts)[:, None], nearest]) ** 2).sum(axis=(0, 2))
                digits = nearest.T.astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [ids, batch["labels"][at].values, pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()),
                     pa.array(error)], ["vec_id", "label", "code", "error"])

    coded = materialize(blocks.mapInArrow(code, "vec_id bigint, label bigint, code string, error bigint"), "vector-codes")
    by_label = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    same = coded["label"].eqNullSafe(by_label["label"])
    return coded.join(by_label, same).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
