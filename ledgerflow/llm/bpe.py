"""Byte-level BPE over a distinct-word table.

Byte-pair merges never cross the borders of the words that the tokenizer's split
pattern makes, so a text's ids are the ids of its words in order.  The texts are
split in Spark, each distinct word of the collection is encoded once, and the ids
return to the texts by position.  Decoding looks every id up in the id-to-piece
table of the vocabulary and joins the pieces.  Special tokens written out in a text
are cut out before the pattern applies, as the tokenizer does.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.word_blocks import answer_documents, code_documents, pack, unpack, unpack_words, vocabularies

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PART_WORDS = 1 << 18  # words of the documents that leave a task together


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, with truncation and padding off.  It is part of the program, not of the data."""
    with open(path, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def special_tokens(tokenizer_json: str) -> list[str]:
    return [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]


@lru_cache(maxsize=1)
def plain_split() -> re.Pattern:
    """``SPLIT`` with its character classes written out up to U+FFFF, for the standard library's faster matcher."""
    plane = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))
    letters, digits, spaces = ("".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(kind, plane))
                               for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def splitter(special: list[str]) -> Callable[[bytes], list[str]]:
    """A function that cuts a UTF-8 text into the words that are encoded on their own."""
    first = "|".join(re.escape(t) for t in sorted(special, key=len, reverse=True))

    def split(text: bytes) -> list[str]:
        beyond = re.search(b"[\xf0-\xf4]", text)  # the first byte of characters above U+FFFF
        words = regex.compile(SPLIT) if beyond else plain_split()
        text = text.decode()
        if not special or not re.search(first, text):
            return words.findall(text)
        return [w for part in re.split(f"({first})", text) for w in ([part] if part in special else words.findall(part))]

    return split


@lru_cache(maxsize=2)
def byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself, or the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def piece_rows(tokenizer_json: str) -> list[tuple[int, bytes]]:
    """The id-to-piece table: every id of the vocabulary with the bytes it stands for."""
    parsed, of = json.loads(tokenizer_json), byte_of_char()
    rows = {i: bytes(of[c] for c in piece) for piece, i in parsed["model"]["vocab"].items()}
    rows |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return sorted(rows.items())


class Pieces:
    """The id-to-piece table as arrays, which decode ids without an object for each word."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.size = np.zeros(rows[-1][0] + 1, np.int64)
        self.size[[i for i, _ in rows]] = [len(piece) for _, piece in rows]
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(piece for _, piece in rows), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(gather(self.bytes, self.start[part], self.size[part]).tobytes()
                        for part in (ids[lo:lo + PART_WORDS] for lo in range(0, len(ids), PART_WORDS)))


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``start``, one after another."""
    until = np.cumsum(size)
    return values[np.repeat(start - until + size, size) + np.arange(until[-1] if len(until) else 0)]


def encode_words(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode vocabulary shards (block, shard, words): equal words meet in one task and are encoded once there."""
    tokenizer_text = words.sparkSession.sparkContext.broadcast(tokenizer_json)

    kind = pa.struct([("sizes", pa.binary()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_text.value)
        known: dict[bytes, list[int]] = {}
        shard = None
        for batch in batches:
            for block, at, packed in zip(batch["block"].to_pylist(), batch["shard"].to_pylist(),
                                         batch["words"].to_pylist()):
                words = unpack_words(packed)
                if at != shard:  # rows come sorted by shard, so the table of one shard is enough
                    known, shard = {}, at
                new = [w for w in words if w not in known]
                for w, e in zip(new, tokenizer.encode_batch_fast([w.decode() for w in new],
                                                                 add_special_tokens=False)):
                    known[w] = e.ids
                ids = [known[w] for w in words]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                answer = {"sizes": pack(sizes), "ids": pack(np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()))}
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([at], pa.int32()), pa.array([answer], kind)],
                                                 ["block", "shard", "answer"])

    return (words.select("block", "shard", "words").repartition(F.col("shard")).sortWithinPartitions("shard")
            .mapInArrow(encode, "block string, shard int, answer struct<sizes:binary,ids:binary>"))


def encode_and_decode(docs: DataFrame, tokenizer_json: str, decoded: bool = True) -> DataFrame:
    """The token ids of every row of ``docs`` and, with ``decoded``, the text they decode to.

    Returns doc_id, ids and decoded.  A null text is an empty one: no ids and an empty
    decoded text.  Repeated rows each give a row; other columns are ignored.
    """
    spark: SparkSession = docs.sparkSession
    blocks = code_documents(docs.select("doc_id", "text", F.lit(False).alias("flag")),
                            splitter(special_tokens(tokenizer_json)), "bpe-words")
    pieces = spark.sparkContext.broadcast(Pieces(piece_rows(tokenizer_json)))  # as large as the vocabulary

    def finish(doc_ids, flags, starts, ends, slots, words, all_ids):
        columns = {"doc_id": [], "ids": []} | ({"decoded": []} if decoded else {})
        first = np.flatnonzero(np.diff(starts // PART_WORDS, prepend=-1))
        for lo, hi in pairwise([*first.tolist(), len(starts)]):  # in parts, since ids take more memory than slots
            own = words[slots[starts[lo]:ends[hi - 1]]]
            ids = gather(all_ids, own["start"], own["size"])
            until = np.concatenate([[0], np.cumsum(own["size"])])
            offsets = until[np.append(starts[lo:hi], ends[hi - 1]) - starts[lo]]
            columns["doc_id"].append(pa.array(doc_ids[lo:hi], pa.int64()))
            columns["ids"].append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)))
            if decoded:
                columns["decoded"].append(pa.array([pieces.value.decode(ids[a:b]).decode("utf-8", "replace")
                                                    for a, b in pairwise(offsets.tolist())], pa.string()))
        return {name: pa.chunked_array(parts) for name, parts in columns.items()}

    def read(codes: list[dict[str, bytes]]) -> tuple[list[np.ndarray], np.ndarray]:
        """Where the ids of each word are, by shard, and the ids of all words: objects for words take several times the memory."""
        kind = [("start", np.int64), ("size", np.int64)]
        places, ids, begin = [np.empty(0, kind)], [np.empty(0, np.int32)], 0  # a block may have no words
        for code in codes:
            size = unpack(code["sizes"])
            places.append(np.empty(len(size), kind))
            places[-1]["size"], places[-1]["start"] = size, begin + np.cumsum(size) - size
            ids.append(unpack(code["ids"]).astype(np.int32))
            begin += len(ids[-1])
        return places, np.concatenate(ids)

    return answer_documents(blocks, encode_words(vocabularies(blocks), tokenizer_json), read, finish,
                            "doc_id bigint, ids array<int>" + ", decoded string" * decoded)
