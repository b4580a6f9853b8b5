"""Restaurants for the word after each word, seated over Spark.

A pair is a word and the word before it; the end of a text comes before the first word
of the next.  Each block of coded documents lists its distinct pairs once, as sorted
numbers, and sends them in ranges, so that equal pairs of all blocks meet in one task.
The numbers are mixed: neither a frequent word nor a word that follows many others
makes a large range.  There the customers of a pair are seated at tables.  Every table
is a customer of the restaurant of single words, the parent that all contexts share.

Each later seating draws the tables anew, given the chances that the parent has learned
by then.  Only pairs with several customers can change, so a range keeps just these, and
asks the shards of the vocabulary for their words alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerflow.llm.word_blocks import decode_block, pack, unpack
from ledgerflow.session import materialize

_MIX = 0x9E3779B97F4A7C15  # odd, so that multiplying by it can be undone
_UNMIX = pow(_MIX, -1, 1 << 64)
BLOCKS_A_TASK = 2  # a range holds about as many pairs as this many blocks
PART_TOKENS = 1 << 20  # tokens looked up at a time

#: The first row of a range lists the pairs of its blocks, those with several customers and their tables; the others
#: tell shards of the vocabulary how many more tables serve a word and are opened after it than before.
_SEATED = ("range int, lists array<struct<block:string, steps:binary>>, counts binary, pairs binary, customers binary, "
           "tables binary, shard int, at binary, served binary, opened binary")
_SEATED_ARROW = pa.schema([("range", pa.int32()), ("lists", pa.list_(pa.struct([("block", pa.string()), ("steps", pa.binary())])))] + [
    (name, pa.int32() if name == "shard" else pa.binary())
    for name in ("counts", "pairs", "customers", "tables", "shard", "at", "served", "opened")])

#: What a block learns about each of its words before the pairs are seated.
WORD = np.dtype([("id", "<u4"), ("count", "<i8")])


def squeeze(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(numbers).tobytes())


def unsqueeze(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    keys = before.astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= word
    keys *= np.uint64(_MIX)
    return keys


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order; sorts the array it is given."""
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the word before and of the word."""
    plain = keys * np.uint64(_UNMIX)
    return (plain >> np.uint64(32)).astype(np.int64), (plain & np.uint64(0xFFFFFFFF)).astype(np.int64)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted numbers as the steps between them, byte planes apart: their high bytes are zero."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = unsqueeze(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1), dtype=np.uint64)


def block_keys(slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each token's pair, and whether training saw both of its words."""
    before = np.roll(slots, 1)  # every text closes with its end, also the last one of a block
    return pair_keys(ids[before], ids[slots]), (counts[before] > 0) & (counts[slots] > 0)


def tables_by_shard(pairs: np.ndarray, tables: np.ndarray, shards: int, number: int | None) -> list[dict]:
    """Rows that tell the shards of the vocabulary about ``tables`` of ``pairs``; those with a range number are answered."""
    before, word = split_keys(pairs)
    ids, place = np.unique(np.concatenate([before, word]), return_inverse=True)
    opened = np.bincount(place[:len(pairs)], tables, len(ids)).astype(np.int64)
    served = np.bincount(place[len(pairs):], tables, len(ids)).astype(np.int64)
    order = np.argsort(ids % shards, kind="stable")
    cut = np.searchsorted(ids[order] % shards, np.arange(shards + 1))
    return [{"range": number, "shard": s, "at": squeeze(ids[order[a:b]] // shards), "served": squeeze(served[order[a:b]]),
             "opened": squeeze(opened[order[a:b]])} for s, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]


@dataclass(frozen=True)
class PairRestaurants:
    """One restaurant for each word that comes before others."""

    discount: float
    strength: float

    def share_for_parent(self, tables: np.ndarray, customers: np.ndarray) -> np.ndarray:
        return (self.strength + self.discount * tables) / (self.strength + customers)

    def probability(self, slots: np.ndarray, words: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Of every token of a block after the word before it.

        ``words`` has id, count, and for each sampled state chance (of the word in the
        parent) and share (for the parent) by slot.  ``own`` has the customers less
        discounts of the block's pairs.  All states count alike.
        """
        keys, known = block_keys(slots, words["id"], words["count"])
        pairs = distinct(keys[known])
        share, chance, customers = (np.ascontiguousarray(words[name]) for name in ("share", "chance", "count"))
        before = np.roll(slots, 1)
        out = np.empty(len(slots))
        for lo in range(0, len(slots), PART_TOKENS):
            part = slice(lo, lo + PART_TOKENS)
            out[part] = np.einsum("ij,ij->i", share[before[part]], chance[slots[part]], dtype=float) / share.shape[1]
            seen = np.flatnonzero(known[part])
            seen = seen[np.argsort(keys[part][seen])]  # looked up in order, which is much faster
            out[lo + seen] += (own[np.searchsorted(pairs, keys[part][seen])]
                               / (self.strength + customers[before[part][seen]]))
        return out

    def seat(self, blocks: DataFrame, numbered: DataFrame, shards: int, tokens: int, known: int,
             seat: Callable, seed: int) -> tuple[DataFrame, DataFrame]:
        """Seat the pairs of all ``blocks``, whose words are answered by ``numbered`` (``WORD`` records).

        The first state from which tables are drawn has each customer at a table of its
        own and words as frequent as their smoothed counts.  Returns ``own`` of this
        seating, and the seating itself, from which ``add_tables`` counts tables by word.
        """
        ranges = max(shards, blocks.count() // BLOCKS_A_TASK)

        def list_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
            parts = [np.frombuffer(x, WORD) for x in right.sort_by("shard")["answer"].to_pylist()]
            out = []
            for row in left.to_pylist():
                flags, starts, ends, slots, words = decode_block(row, parts)
                keys, seen = block_keys(slots, words["id"], words["count"])
                pairs = distinct(keys[seen])
                learned = np.sort(keys[seen & np.repeat(flags, ends - starts)])
                counts = np.searchsorted(learned, pairs, "right") - np.searchsorted(learned, pairs)
                by_id = np.sort(words, order="id")
                before, word = (by_id["count"][np.searchsorted(by_id["id"], ids)] for ids in split_keys(pairs))
                mass = np.log((self.strength + self.discount * before) * (word + 0.5) / (tokens + 0.5 * (known + 1)))
                cut = np.searchsorted((pairs >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32),
                                      np.arange(ranges + 1, dtype=np.uint64))
                out += [{"block": row["block"], "range": i, "pairs": pack_sorted(pairs[a:b]), "counts": pack(counts[a:b]),
                         "mass": squeeze(np.clip(np.round(4 * mass[a:b]), -128, 127).astype(np.int8))}  # enough to start from
                        for i, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
            return pa.Table.from_pylist(out, pa.schema([("block", pa.string()), ("range", pa.int32()),
                                                        ("pairs", pa.binary()), ("counts", pa.binary()),
                                                        ("mass", pa.binary())]))

        def seat_range(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("block")
            lists = [unpack_sorted(x) for x in rows["pairs"].to_pylist()]
            ends = np.cumsum([len(x) for x in lists])
            pairs, first, at = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
            counts = np.bincount(at, np.concatenate([unpack(x) for x in rows["counts"].to_pylist()])).astype(np.int64)
            mass = np.concatenate([unsqueeze(x, np.int8) for x in rows["mass"].to_pylist()])[first]
            number, several = rows["range"][0].as_py(), counts > 1
            tables = seat(counts[several], np.exp(mass[several] / 4), self.discount, np.random.default_rng([seed, number]))
            lists = [{"block": block, "steps": pack(np.diff(at[a:b], prepend=0))}
                     for block, a, b in zip(rows["block"].to_pylist(), [0, *ends], ends)]
            return pa.Table.from_pylist([
                {"range": number, "lists": lists, "counts": pack(counts), "pairs": pack_sorted(pairs[several]),
                 "customers": pack(counts[several]), "tables": pack(tables)},
                *tables_by_shard(pairs[counts == 1], np.ones(int((counts == 1).sum())), shards, None),
                *tables_by_shard(pairs[several], tables, shards, number)], _SEATED_ARROW)

        texts = blocks.select("block", "flags", "ends", "slots", "shard_of")
        seated = materialize(
            texts.groupBy("block").cogroup(numbered.groupBy("block"))
            .applyInArrow(list_pairs, "block string, range int, pairs binary, counts binary, mass binary")
            .groupBy("range").applyInArrow(seat_range, _SEATED), "lm-pairs")
        return self.own(seated, [seated], shards), seated

    def seat_again(self, seated: DataFrame, words: DataFrame, chances: Callable[[dict], np.ndarray], shards: int,
                   seat: Callable, seed: list[int]) -> DataFrame:
        """The next seating after ``seated``, given the parent's ``chances`` of the words in a row of ``words``."""
        def answer(asked: pa.Table, learned: pa.Table) -> pa.Table:
            out = []
            for row in learned.to_pylist() if len(asked) else []:
                chance, opened = chances(row).astype(np.float32), np.frombuffer(row["opened"], np.int64)
                for number, at in zip(asked["range"].to_pylist(), asked["at"].to_pylist()):
                    at = unsqueeze(at, np.int64)
                    out.append({"range": number, "shard": row["shard"], "chance": squeeze(chance[at]), "opened": pack(opened[at])})
            return pa.Table.from_pylist(out, pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("chance", pa.binary()),
                                                        ("opened", pa.binary())]))

        def draw(left: pa.Table, right: pa.Table) -> pa.Table:
            row, right = left.to_pylist()[0], right.sort_by("shard")
            pairs, customers = unpack_sorted(row["pairs"]), unpack(row["customers"])
            ids, place = np.unique(np.concatenate(split_keys(pairs)), return_inverse=True)
            order = np.argsort(ids % shards, kind="stable")
            chance, opened = np.empty((2, len(ids)))
            chance[order] = np.concatenate([np.empty(0)] + [unsqueeze(x, np.float32) for x in right["chance"].to_pylist()])
            opened[order] = np.concatenate([np.empty(0)] + [unpack(x) for x in right["opened"].to_pylist()])
            mass = (self.strength + self.discount * opened[place[:len(pairs)]]) * chance[place[len(pairs):]]
            tables = seat(customers, mass, self.discount, np.random.default_rng([*seed, row["range"]]))
            return pa.Table.from_pylist([row | {"tables": pack(tables)}, *tables_by_shard(
                pairs, tables - unpack(row["tables"]), shards, row["range"])], _SEATED_ARROW)

        asked = seated.where("range is not null and shard is not null").select("range", "shard", "at")
        answers = asked.groupBy("shard").cogroup(words.groupBy("shard")).applyInArrow(
            answer, "range int, shard int, chance binary, opened binary")
        return materialize(seated.where("shard is null").select("range", "pairs", "customers", "tables").groupBy("range")
                           .cogroup(answers.groupBy("range")).applyInArrow(draw, _SEATED), "lm-pairs")

    def own(self, first: DataFrame, seatings: list[DataFrame], shards: int) -> DataFrame:
        """The pairs' customers less discounts, as a mean over ``seatings``: block, shard and answer.

        An answer is in the order of the block's distinct keys.  ``first`` is the seating that ``seat`` returned.
        """
        def answer(left: pa.Table, right: pa.Table) -> pa.Table:
            row, tables = left.to_pylist()[0], [unpack(x) for x in right["tables"].to_pylist()]
            counts = unpack(row["counts"])
            own = (np.minimum(counts, 1) * (1 - self.discount)).astype(np.float32)
            own[counts > 1] = counts[counts > 1] - self.discount * np.mean(tables, axis=0)
            return pa.Table.from_pylist([{"block": x["block"], "shard": shards + row["range"],
                                          "answer": squeeze(own[np.cumsum(unpack(x["steps"]))])} for x in row["lists"]],
                                        pa.schema([("block", pa.string()), ("shard", pa.int32()), ("answer", pa.binary())]))

        tables = reduce(DataFrame.unionByName, [s.where("shard is null").select("range", "tables") for s in seatings])
        return (first.where("shard is null").select("range", "lists", "counts").groupBy("range")
                .cogroup(tables.groupBy("range")).applyInArrow(answer, "block string, shard int, answer binary"))


def add_tables(words: DataFrame, seated: DataFrame) -> DataFrame:
    """The word table after a seating: customers (tables that serve a word) and opened (those after it), and the earlier ones."""
    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row in left.to_pylist():
            served, opened, earlier = *np.zeros((2, len(row["words"])), np.int64), []
            if "customers" in row:
                earlier = [*row["earlier"], {"customers": row["customers"], "opened": row["opened"]}]
                served += np.frombuffer(row["customers"], np.int64)
                opened += np.frombuffer(row["opened"], np.int64)
            for part in right.to_pylist():
                at = unsqueeze(part["at"], np.int64)
                served[at] += unsqueeze(part["served"], np.int64)
                opened[at] += unsqueeze(part["opened"], np.int64)
            out.append({"shard": row["shard"], "words": row["words"], "counts": row["counts"], "customers": served.tobytes(),
                        "opened": opened.tobytes(), "total": int(served.sum()), "earlier": earlier})
        return pa.Table.from_pylist(out, pa.schema([
            ("shard", pa.int32()), ("words", pa.list_(pa.binary())), ("counts", pa.binary()),
            ("customers", pa.binary()), ("opened", pa.binary()), ("total", pa.int64()),
            ("earlier", pa.list_(pa.struct([("customers", pa.binary()), ("opened", pa.binary())])))]))

    tables = seated.where("shard is not null").select("shard", "at", "served", "opened")
    return words.groupBy("shard").cogroup(tables.groupBy("shard")).applyInArrow(
        add, "shard int, words array<binary>, counts binary, customers binary, opened binary, total bigint, "
             "earlier array<struct<customers:binary, opened:binary>>")
