"""Find benchmark passages in documents with spaced seeds.

A seed is a mask over consecutive tokens that looks at some positions and ignores the
others, so a passage with substituted words still shares seeds with the original.  The
seeds of the benchmark are hashed once and joined with those of every document
position.  Around each common seed the two texts are compared token by token.

The benchmark goes to the tasks in blocks whose index has a bounded size.  A larger one
takes more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.minhash import WordHashes

#: The last three meet every stretch of 15 tokens with three substituted.
MASKS = ("11101100111", "1101101011011", "111001011001011", "1110111", "11010001011", "11101011")
LEAST_EQUAL = 12
INDEX_BYTES = 128 << 20  # of the index that each task holds
TOKEN_BYTES = 8 + 8 * len(MASKS)  # in the index: its hash, and a seed with its position for each mask
_PLAIN = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))


def tokens(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Hashes of the words of a UTF-8 text: letter case folded in every script, ASCII punctuation taken as blanks."""
    words = text.decode().casefold().encode().translate(_PLAIN).split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def seeds(found: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each position at which the mask fits."""
    out = np.zeros(max(0, len(found) - len(mask) + 1), np.uint64)
    for i in (i for i, bit in enumerate(mask) if bit == "1"):
        out = (out ^ found[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def best_overlap(same: np.ndarray, least: int = 0) -> tuple[int, int, int]:
    """Start, end and equal tokens of the stretch with the most equal tokens over four times the others.

    Where that stretch has fewer than ``least`` equal tokens, as in short items with a
    few substitutions, it is the one with the most equal tokens and at most a fifth others.
    """
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    start = int(total[:end + 1].argmin()) if end else 0
    equal = np.concatenate([[0], np.cumsum(same)])
    if equal[end] - equal[start] < least <= equal[-1]:
        ends = len(same) - np.searchsorted(np.maximum.accumulate(total[::-1]), total)  # the last end with no lower total
        start = int((equal[ends] - equal).argmax())
        inside = start + np.flatnonzero(same[start:ends[start]])
        start, end = int(inside[0]), int(inside[-1]) + 1
    return start, end, int(equal[end] - equal[start])


class _Seeds:
    """The seeds of a block of benchmark items, sorted by hash for each mask.

    Half of a seed's hash is kept.  The few positions that meet by chance are told
    apart when the texts are compared.
    """

    def __init__(self, items: list[tuple[int | None, bytes]]):
        hashes = WordHashes()
        found = [(i, t) for i, t in ((i, tokens(text, hashes)) for i, text in items) if len(t)]
        self.ids = [i for i, _ in found]
        self.starts = np.cumsum([0] + [len(t) for _, t in found])
        self.tokens = np.concatenate([np.empty(0, np.uint64)] + [t for _, t in found])
        by_mask = defaultdict(list)
        for start, (_, t) in zip(self.starts.tolist(), found):
            for mask in {m[:len(t)] for m in MASKS}:  # an item shorter than a mask is met by the part that fits
                h = seeds(t, mask) >> np.uint64(32)
                by_mask[mask].append((h.astype(np.uint32), np.arange(start, start + len(h), dtype=np.uint32)))
        del found
        self.by_mask = {}
        for mask in list(by_mask):
            h, position = (np.concatenate(x) for x in zip(*by_mask.pop(mask)))
            order = np.argsort(h, kind="stable")
            likely = np.zeros(1 << 20, bool)
            likely[h >> np.uint32(12)] = True
            self.by_mask[mask] = h[order], position[order], likely

    def item(self, at: int) -> np.ndarray:
        return self.tokens[self.starts[at]:self.starts[at + 1]]

    def hits(self, document: np.ndarray) -> set[tuple[int, int]]:
        """(item, where the item would begin in the document) for every common seed."""
        out = set()
        for mask, (h, position, likely) in self.by_mask.items():
            own = (seeds(document, mask) >> np.uint64(32)).astype(np.uint32)
            at = np.flatnonzero(likely[own >> np.uint32(12)])
            low, high = np.searchsorted(h, own[at]), np.searchsorted(h, own[at], "right")
            for p, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                there = position[a:b].astype(np.int64)
                item = np.searchsorted(self.starts, there, "right") - 1
                out.update(zip(item.tolist(), (p - there + self.starts[item]).tolist()))
        return out


def contaminated(docs: DataFrame, benchmark: DataFrame, least_equal: int = LEAST_EQUAL,
                 index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) that holds a passage of a ``benchmark`` item (item_id, text).

    A passage counts when at least ``least_equal`` tokens, or all of a shorter item, agree
    in order and at most a fifth of the tokens between them are substituted.  Returns a
    row for each document and item: doc_id, item_id, start and end (tokens of the
    document), n_equal and n_item_tokens, which tells very short items apart.  Null and
    empty texts match nothing, an empty benchmark gives no rows, repeated documents and
    repeated items each give their rows, and other columns are ignored.
    """
    words = benchmark.agg(F.sum(F.regexp_count("text", F.lit(r"[^\s\p{Punct}]+")))).first()[0] or 0
    blocks = -(-words * TOKEN_BYTES // index_bytes) or 1

    def scan(block: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        asked = docs.sparkSession.sparkContext.broadcast(_Seeds([(r[0], (r[1] or "").encode()) for r in rows]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, index = WordHashes(), asked.value
            for batch in batches:
                out = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                    document, best = tokens(text or b"", hashes), {}
                    for item, begin in index.hits(document):
                        own = index.item(item)
                        cut = max(0, -begin)
                        there = document[begin + cut:begin + len(own)]
                        least = min(least_equal, len(own))
                        start, end, equal = best_overlap(own[cut:cut + len(there)] == there, least)
                        if equal >= least:
                            best[item] = max(best.get(item, (0,)), (equal, begin + cut + start, begin + cut + end))
                    out += [(doc_id, index.ids[i], a, b, n, len(index.item(i)))
                            for i, (n, a, b) in sorted(best.items())]
                columns = list(zip(*out)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        return docs.select("doc_id", "text").mapInArrow(search, ", ".join(f"{n} bigint" for n in names))

    names = ["doc_id", "item_id", "start", "end", "n_equal", "n_item_tokens"]
    return reduce(DataFrame.unionByName, map(scan, range(blocks)))
