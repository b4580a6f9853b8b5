"""Documents coded as positions into block vocabularies, so that words travel once per block.

Looking something up for every word of a corpus (its token ids, its corpus count)
by exploding the texts would shuffle a row per word.  Here the documents of a
block are first coded: each distinct word of the block gets a slot, and the texts
become slot numbers.  Only the block's distinct words travel.  They are cut into
shards by word hash, so equal words of all blocks meet in one shard, are answered
once, and the answers return to their block by position.

A frequent word costs one entry per block, however many documents hold it, so no
word makes a hot task.  Blocks are written to the shared folder once: their
numbering survives the loss of an executor.
"""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

BLOCK_BYTES = 32 << 20

_CODED = ("block string, doc_ids array<bigint>, flags binary, ends binary, slots binary, shard_of binary, "
          "shards array<struct<shard:int, words:binary, counts:binary>>")


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed: a byte for each small one, byte planes apart for the rest."""
    first = np.minimum(numbers, 255).astype(np.uint8)
    rest = (numbers[first == 255] - 255).astype("<u4").view(np.uint8).reshape(-1, 4).T
    data = len(first).to_bytes(8, "little") + first.tobytes() + np.ascontiguousarray(rest).tobytes()
    return zstandard.ZstdCompressor(level=3).compress(data)


def unpack(data: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompress(data)
    end = 8 + int.from_bytes(data[:8], "little")
    numbers = np.frombuffer(data[8:end], np.uint8).astype(np.int64)
    rest = np.ascontiguousarray(np.frombuffer(data[end:], np.uint8).reshape(4, -1).T)
    numbers[numbers == 255] += rest.view("<u4").reshape(-1)
    return numbers


def pack_words(words: list[bytes]) -> bytes:
    """Words of UTF-8 text, which never holds the byte 255."""
    return zstandard.ZstdCompressor(level=3).compress(b"\xff".join(words))


def unpack_words(data: bytes) -> list[bytes]:
    """The words of ``pack_words``, for at least one word."""
    return zstandard.ZstdDecompressor().decompress(data).split(b"\xff")


def shard_count(df: DataFrame) -> int:
    """One shard of the vocabulary for each shuffle partition of the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def code_documents(docs: DataFrame, split: Callable[[bytes], list[bytes] | list[str]], label: str,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``docs`` (doc_id, text, flag) as coded blocks and return them.

    ``split`` cuts a UTF-8 text into its words.  ``flag`` marks the documents whose
    words are counted.  A null text has the words of an empty one.  A block ends once
    its texts reach ``block_bytes``; a longer document makes a block of its own.
    """
    shards = shard_count(docs)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, flags, coded, size = [], [], [], 0
        slot: dict = defaultdict()
        slot.default_factory = slot.__len__

        def block() -> pa.RecordBatch:
            found = [w.encode() if isinstance(w, str) else w for w in slot]
            all_slots = np.concatenate(coded)
            frequent = np.argsort(-np.bincount(all_slots, minlength=len(found)), kind="stable")
            words = [found[i] for i in frequent]  # frequent words get small numbers, which pack well
            rank = np.empty(len(words), np.int32)
            rank[frequent] = np.arange(len(words), dtype=np.int32)
            all_slots = rank[all_slots]
            shard = np.fromiter((zlib.crc32(w) % shards for w in words), np.int32, len(words))
            order = np.argsort(shard, kind="stable")
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            counts = np.bincount(all_slots[np.repeat(np.array(flags, bool), lengths)], minlength=len(words))
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            cut = [{"shard": s, "words": pack_words([words[i] for i in order[a:b]]), "counts": pack(counts[order[a:b]])}
                   for s, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
            row = {"block": uuid.uuid4().hex, "doc_ids": ids, "flags": np.array(flags, np.uint8).tobytes(),
                   "ends": pack(np.cumsum(lengths)), "slots": pack(all_slots), "shard_of": pack(shard),
                   "shards": cut}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            texts = (text.as_py() for text in batch["text"].cast(pa.binary()))  # one at a time, as texts may be long
            for doc_id, text, flag in zip(batch["doc_id"].to_pylist(), texts, batch["flag"].to_pylist()):
                words = split(text or b"")
                ids.append(doc_id)
                flags.append(bool(flag))
                coded.append(np.fromiter(map(slot.__getitem__, words), np.int32, len(words)))
                size += len(text or b"")
                if size >= block_bytes:
                    yield block()
                    ids, flags, coded, size = [], [], [], 0
                    slot.clear()
        if ids:
            yield block()

    schema = pa.schema([
        ("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("flags", pa.binary()), ("ends", pa.binary()),
        ("slots", pa.binary()), ("shard_of", pa.binary()),
        ("shards", pa.list_(pa.struct([("shard", pa.int32()), ("words", pa.binary()),
                                       ("counts", pa.binary())])))])
    return materialize(docs.select("doc_id", "text", "flag").mapInArrow(code, _CODED), label)


def vocabularies(blocks: DataFrame) -> DataFrame:
    """The distinct words of every block, a row for each shard: block, shard, words and counts, both packed."""
    return blocks.select("block", F.explode("shards").alias("s")).select("block", "s.shard", "s.words", "s.counts")


def decode_block(row: dict, parts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """A block's flags, where its documents start and end, their slots, and ``parts`` (an array for each shard) by slot."""
    order = np.argsort(unpack(row["shard_of"]), kind="stable")
    by_shard = np.concatenate(parts) if parts else np.empty(0)
    answer = np.empty_like(by_shard)
    answer[order] = by_shard
    ends = unpack(row["ends"])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return np.frombuffer(row["flags"], np.uint8).astype(bool), starts, ends, unpack(row["slots"]), answer


def answer_documents(blocks: DataFrame, answers: DataFrame, read: Callable[[list], tuple[list[np.ndarray], object]],
                     finish: Callable, schema: str) -> DataFrame:
    """Bring the shards' answers back to their blocks and finish each document.

    ``answers`` holds block, shard and answer; ``read(answers)`` of a block returns an
    array for each shard, with one entry a word, and whatever the entries refer to.
    ``finish(doc_ids, flags, starts, ends, slots, answer, shared)`` gets one block, with
    ``answer[slot]`` the entry of a slot's word, and returns the output columns by name.
    """
    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        parts, shared = read(right.sort_by("shard")["answer"].to_pylist())
        out = []
        for row in left.to_pylist():
            flags, starts, ends, slots, answer = decode_block(row, parts)
            out.append(finish(row["doc_ids"], flags, starts, ends, slots, answer, shared))
        return pa.concat_tables([pa.table(x) for x in out])

    texts = blocks.select("block", "doc_ids", "flags", "ends", "slots", "shard_of")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join, schema)
