"""Fixity audit of archive replicas with Merkle trees.

Every record of a web archive file is hashed.  Records are then hashed together by
ranges of their offset, ranges by sixteen, and so on up to one root per file.  Two
replicas are compared root by root, and only branches that differ are followed down,
so a sound file costs one comparison and a damaged record is found by its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import ordered_prefix
from ledgerflow.session import materialize

RANGE_BYTES = 256 << 10
FAN_OUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves of the tree: archive, record_id, offset, length and hash of every record.

    ``records`` has archive (the file), record_id (its order in the file) and content.
    Offsets are the sum of the lengths before a record.  A null content has no bytes.
    Only hashes and lengths are shuffled.  Offsets come from a running total over all
    archives, so one archive with most of the records is spread like many small ones.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    hashed = records.select(F.coalesce("archive", F.lit("")).alias("archive"), "record_id",
                            F.octet_length(content).cast("bigint").alias("length"), F.sha2(content, 256).alias("hash"))
    placed = (ordered_prefix(hashed, ["archive", "record_id", "hash"], "end", value=F.col("length"))
              .withColumn("begin", F.col("end") - F.col("length")).drop("end"))
    first = placed.groupBy("archive").agg(F.min("begin").alias("first"))
    return placed.join(first, "archive").withColumn("offset", F.col("begin") - F.col("first")).drop("begin", "first")


def _leaves(records: DataFrame) -> DataFrame:
    """What ranges are hashed from: every record, but empty ones at the same offset as one leaf with their number."""
    columns = ["archive", "node", "offset", "hash"]
    empty = records.where("length = 0").groupBy(columns).agg(F.count("*").alias("n"))
    return records.where("length > 0").select(columns).unionByName(
        empty.withColumn("hash", F.concat_ws("*", "hash", "n")).drop("n"))


def _joined(nodes: DataFrame, parent, order: str) -> DataFrame:
    """Hash the children of each parent in order."""
    child = F.struct(order, "hash")
    return (nodes.withColumn("parent", parent).groupBy("archive", "parent").agg(F.sha2(F.array_join(F.transform(
        F.array_sort(F.collect_list(child)), lambda c: F.concat_ws(":", c[order], c["hash"])), ",").cast("binary"), 256).alias("hash"))
        .withColumnRenamed("parent", "node"))


class MerkleTree:
    """The hashes of one replica: the records, and a table of nodes for each level above them."""

    def __init__(self, records: DataFrame, levels: int, range_bytes: int = RANGE_BYTES):
        self.records = materialize(record_hashes(records).withColumn(
            "node", F.floor(F.col("offset") / range_bytes)), "record-hashes")
        nodes = materialize(_joined(_leaves(self.records), F.col("node"), "offset"), "tree-nodes")
        self.levels = [nodes]
        for _ in range(levels):
            nodes = materialize(_joined(nodes, F.floor(F.col("node") / FAN_OUT), "node"), "tree-nodes")
            self.levels.append(nodes)


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    sides = [side.select(*keys, *[F.col(c).alias(f"{c}_{i}") for c in side.columns if c not in keys])
             for i, side in ((1, first), (2, second))]
    return sides[0].join(sides[1], keys, "full_outer").where(~F.col("hash_1").eqNullSafe(F.col("hash_2")))


def damaged_records(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES,
                    levels: int = 3) -> DataFrame:
    """Records on which two copies of a collection (archive, record_id, content) disagree.

    Returns archive, record_id, offset (in the original, or in the replica where the
    record is missing from the original), hash_1, hash_2 and state: changed, missing
    (from the replica) or added.  A record that is only shifted is sound.  With three levels
    above 256 KB ranges, a root covers 1 GB of an archive; longer files have more roots.
    Records that repeat an archive and record_id are compared in the order of their hashes.
    Two empty or equal collections give no rows.  Other columns are ignored.
    """
    trees = [MerkleTree(r, levels, range_bytes) for r in (original, replica)]
    branches = _differing(trees[0].levels[-1], trees[1].levels[-1], ["archive", "node"]).select("archive", "node")
    for level in range(levels - 1, -1, -1):
        above = materialize(branches.withColumnRenamed("node", "above"), "tree-differences")
        sides = [t.levels[level].withColumn("above", F.floor(F.col("node") / FAN_OUT))
                 .join(above, ["archive", "above"], "left_semi").drop("above") for t in trees]
        branches = _differing(*sides, ["archive", "node"]).select("archive", "node")
    ranges = materialize(branches, "tree-differences")
    copy = F.row_number().over(Window.partitionBy("archive", "record_id").orderBy("hash", "offset"))
    held = [t.records.join(ranges, ["archive", "node"], "left_semi").drop("node").withColumn("copy", copy) for t in trees]
    state = (F.when(F.col("hash_2").isNull(), "missing").when(F.col("hash_1").isNull(), "added").otherwise("changed"))
    return _differing(*held, ["archive", "record_id", "copy"]).select(
        "archive", "record_id", F.coalesce("offset_1", "offset_2").alias("offset"), "hash_1", "hash_2", state.alias("state"))
