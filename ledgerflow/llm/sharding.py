"""Shards of equal size from a consistent-hash ring with bounded loads.

Every shard owns many points of a ring.  A document belongs to the next point clockwise
from the hash of its id.  A shard takes no more documents than its quota; what overflows
goes on clockwise to the next point whose shard has room.  Another shard therefore takes
over its own stretches of the ring and shifts some overflow; most documents stay.

Overflow is settled between stretches, not documents: Spark ranks the documents around
the ring and counts each stretch, and those counts, one for each point of the ring, are all
that the driver sees.  A document then finds its shard by its rank.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import ordered_prefix
from ledgerflow.session import materialize

POINTS = 128  # of each shard on the ring


def ring(shards: int, points: int = POINTS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all points in ring order, as signed 64-bit numbers, and the shard that owns each."""
    def position(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}:{point}".encode(), digest_size=8).digest(), "little", signed=True)

    where = np.array([position(s, p) for s in range(shards) for p in range(points)], np.int64)
    order = np.argsort(where, kind="stable")
    return where[order], np.repeat(np.arange(shards), points)[order]


def quotas(documents: int, shards: int, slack: float = 0.0) -> np.ndarray:
    """The most documents of each shard: even to one document without ``slack``, else above the mean by that share."""
    if slack:
        return np.full(shards, math.ceil((1 + slack) * documents / shards))
    return np.full(shards, documents // shards) + (np.arange(shards) < documents % shards)


def settle(counts: np.ndarray, owner: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int]]:
    """Send the documents of each stretch to shards with room: (stretch, shard, number), in ring order.

    All stretches first ask the point at their end, then what was refused asks the next
    point, and so on.  A shard asked by several serves them in ring order.
    """
    left, room, taken = counts.copy(), room.copy(), []
    stretches = np.arange(len(counts))
    for hop in range(len(counts)):
        if not left.any():
            break
        asked = np.roll(owner, -hop)
        order = np.argsort(asked, kind="stable")
        before = np.cumsum(left[order]) - left[order]
        first = np.searchsorted(asked[order], asked[order])
        given = np.empty_like(left)
        given[order] = np.clip(room[asked[order]] - (before - before[first]), 0, left[order])
        np.subtract.at(room, asked, given)
        left -= given
        taken += [(int(i), hop, int(asked[i]), int(given[i])) for i in stretches[given > 0]]
    return [(i, shard, number) for i, _, shard, number in sorted(taken)]


def assign_shards(docs: DataFrame, shards: int = 24, slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard and its place there.

    Returns doc_id, size (UTF-8 bytes of the text and 8 more), text_crc32, shard and slot
    (from 0, without gaps).  Without ``slack`` the shards' row counts differ by one at most.

    A null text is an empty one.  Null ids share one place on the ring; so do repeated ids,
    and both overflow to other shards like any rows.  An empty table gives an empty result;
    other columns are ignored.
    """
    keys = materialize(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"),
        F.xxhash64("doc_id").alias("position"), F.monotonically_increasing_id().alias("row")), "shard-keys")
    # Rows that agree in all but `row` can change places, so `row` only keeps copies from filling one task.
    ranked = ordered_prefix(keys, ["position", "doc_id", "size", "text_crc32", "row"], "rank")
    positions, owner = ring(shards, points)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(positions), np.int64)
        for batch in batches:
            at = np.searchsorted(positions, batch["position"].to_numpy()) % len(positions)
            found += np.bincount(at, minlength=len(positions))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["stretch", "n"])

    def by_stretch() -> np.ndarray:
        """Documents before each point; those after the last point belong to the first, and rank last."""
        rows = keys.select("position").mapInArrow(count, "stretch bigint, n bigint").groupBy("stretch").agg(F.sum("n").alias("n"))
        out = np.zeros(len(positions), np.int64)
        for row in rows.collect():
            out[row.stretch] = row.n
        return out

    counts = by_stretch()
    total = int(counts.sum())
    ahead = keys.where(F.col("position") <= int(positions[0])).count()  # of the first stretch, these rank first
    segments = settle(counts, owner, quotas(total, shards, slack))
    number = np.array([n for *_, n in segments], np.int64)
    shard = np.array([s for _, s, _ in segments], np.int64)
    start = np.cumsum(number) - number
    slot = np.array([number[:i][shard[:i] == s].sum() for i, s in enumerate(shard)], np.int64)
    after = int(counts[0]) - ahead  # how far the ring's order is turned against the ranks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (batch["rank"].to_numpy() - 1 + after) % total
            own = np.searchsorted(start, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["size"], batch["text_crc32"], pa.array(shard[own], pa.int32()),
                 pa.array(slot[own] + at - start[own], pa.int64())], ["doc_id", "size", "text_crc32", "shard", "slot"])

    return (ranked.select("doc_id", "size", "text_crc32", "rank")
            .mapInArrow(place, "doc_id bigint, size bigint, text_crc32 bigint, shard int, slot bigint"))
