"""A hierarchical Pitman-Yor language model, sampled by Gibbs sweeps over Spark.

Every word has a restaurant for the words that follow it.  All of these share one
parent, the restaurant of single words, whose customers are their tables.  Its dishes
come from a spelling model: restaurants for the symbol after the last three, two, one
and no bytes of a word, in which contexts with the same recent bytes share a parent.  A
word is so predicted by what came before it, by its own count, and by how it is spelled.
All words that training never saw count as one token, "unknown", as they do for the
smoothed counts that the score is compared with; its probability is that of a new table
serving any of them.

Each sweep seats the pairs of words given the chances that single words have by then (see
``word_pairs``; the first sweep takes their counts), then the customers of every word
given the sampled state of the spelling model (both in Spark, over the whole vocabulary).
It sends the words of the opened tables to the spelling restaurants, and seats those from
the longest context to the shortest.  Predictive
probabilities are averaged over the sweeps after the burn-in.

What reaches the driver is the spelling model: counts of (context, symbol) pairs, at
most 2**24 of them however large the collection, since contexts have 16 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.word_blocks import code_documents, decode_block, shard_count, unpack, unpack_words, vocabularies
from ledgerflow.llm.word_pairs import WORD, PairRestaurants, add_tables, unsqueeze
from ledgerflow.session import materialize

END = b""  # the end of a text, a token like the words
_STOP = 10  # a line feed ends every spelled word; no word holds one
#: Bits of the context that restaurants see after the last 0, 1, 2 and 3 bytes: 6 bits of the last byte, 5 of those before.
_MASKS = (0, 0b111111 << 10, 0b11111111111 << 5, 0xFFFF)


def words_and_end(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z lowered, then the end of the text."""
    return [*text.lower().split(), END]


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of each word with its context, as context * 256 + symbol, and where each word starts."""
    symbol = np.frombuffer(b"\n".join(words) + b"\n", np.uint8).astype(np.int64)
    last = np.concatenate([[_STOP], symbol[:-1]])
    second = np.where(last == _STOP, _STOP, np.concatenate([[_STOP], last[:-1]]))
    third = np.where(second == _STOP, _STOP, np.concatenate([[_STOP], second[:-1]]))
    context = (last & 63) << 10 | (second & 31) << 5 | third & 31
    return context << 8 | symbol, np.flatnonzero(last == _STOP)


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables serve each dish when its customers arrive one after another.

    With i customers at t tables, the next one opens a table with probability
    new_table / (new_table + i - discount * t).  From the 40th customer on, a twentieth
    as many as are seated arrive together, over which this hardly changes.
    """
    order = np.argsort(-customers, kind="stable")
    c, a, t = customers[order], new_table[order], np.minimum(customers[order], 1).astype(np.int64)
    seated = 1
    while (active := int(np.searchsorted(-c, -seated, side="left"))) > 0:
        arriving = np.minimum(max(1, seated // 20), c[:active] - seated)
        t[:active] += rng.binomial(arriving, a[:active] / (a[:active] + seated + arriving / 2 - 0.5
                                                           - discount * t[:active]))
        seated += max(1, seated // 20)
    out = np.empty_like(t)
    out[order] = t
    return out


@dataclass
class Spelling:
    """One sampled state: for each context length the seen pairs with their own share, and each context's share for its parent."""

    pairs: list[np.ndarray]
    own: list[np.ndarray]
    parent: list[np.ndarray]
    tables: list[np.ndarray]

    @classmethod
    def empty(cls) -> Spelling:
        none = [np.empty(0, np.int64)] * 4
        return cls(none, [np.empty(0)] * 4, [np.ones(1 << 16, np.float32)] * 4, [np.zeros(1 << 16)] * 4)

    def probability(self, pairs: np.ndarray, longest: int = 3) -> np.ndarray:
        """Of each symbol after its context, using contexts of at most ``longest`` bytes (-1: any symbol alike)."""
        p = np.full(len(pairs), 1 / 256)
        for k in range(longest + 1):
            context = pairs >> 8 & _MASKS[k]
            key = context << 8 | pairs & 255
            p *= self.parent[k][context]
            if len(self.pairs[k]):
                at = np.minimum(np.searchsorted(self.pairs[k], key), len(self.pairs[k]) - 1)
                p += np.where(self.pairs[k][at] == key, self.own[k][at], 0)
        return p

    def resampled(self, pairs: np.ndarray, customers: np.ndarray, discount: float, strength: float,
                  rng: np.random.Generator) -> Spelling:
        """Seat new customers, from the longest context down; each table sends one customer to the parent."""
        new = Spelling([None] * 4, [None] * 4, [None] * 4, [None] * 4)
        for k in (3, 2, 1, 0):
            context = pairs >> 8
            total = np.bincount(context, customers, 1 << 16)
            before = np.maximum(self.tables[k], np.bincount(context, minlength=1 << 16))
            mass = (strength + discount * before[context]) * self.probability(pairs, k - 1)
            tables = seat(customers, mass, discount, rng)
            new.tables[k] = np.bincount(context, tables, 1 << 16)
            new.pairs[k] = pairs
            new.own[k] = (customers - discount * tables) / (strength + total[context])
            new.parent[k] = ((strength + discount * new.tables[k]) / (strength + total)).astype(np.float32)
            if k:
                shorter = (context & _MASKS[k - 1]) << 8 | pairs & 255
                pairs, at = np.unique(shorter, return_inverse=True)
                customers = np.bincount(at, tables).astype(np.int64)
        return new


def word_probability(words: list[bytes], spelling: Spelling) -> np.ndarray:
    if not words:
        return np.empty(0)
    pairs, starts = spell(words)
    distinct, at = np.unique(pairs, return_inverse=True)
    return np.exp(np.add.reduceat(np.log(spelling.probability(distinct))[at], starts))


def _merge_words(rows: pa.Table) -> pa.Table:
    """The words of one shard over all blocks, sorted, with their counts in the training texts."""
    total: dict[bytes, int] = {}
    for words, counts in zip(rows["words"].to_pylist(), rows["counts"].to_pylist()):
        for w, c in zip(unpack_words(words), unpack(counts).tolist()):
            total[w] = total.get(w, 0) + c
    words = sorted(total)
    counts = np.array([total[w] for w in words], np.int64)
    return pa.table({"shard": rows["shard"][:1], "words": pa.array([words], pa.list_(pa.binary())),
                     "counts": pa.array([counts.tobytes()], pa.binary()),
                     "tokens": pa.array([int(counts.sum())], pa.int64()),
                     "known": pa.array([int((counts > 0).sum())], pa.int64())})


def answer_words(vocabulary: DataFrame, table: DataFrame, records: Callable[[dict], np.ndarray]) -> DataFrame:
    """For every block's words the records that ``records`` makes of a row of ``table``, one a word."""
    def answer(asked: pa.Table, learned: pa.Table) -> pa.Table:
        out = []
        for row in learned.to_pylist():
            found = records(row)
            at = {w: i for i, w in enumerate(row["words"])}
            out += [found[[at[w] for w in unpack_words(words)]].tobytes() for words in asked["words"].to_pylist()]
        return pa.table({"block": asked["block"], "shard": asked["shard"], "answer": pa.array(out, pa.binary())})

    return (vocabulary.select("block", "shard", "words").groupBy("shard").cogroup(table.groupBy("shard"))
            .applyInArrow(answer, "block string, shard int, answer binary"))


def score_documents(docs: DataFrame, held_out, seed: int = 7, burn_in: int = 1, samples: int = 2,
                    pair_discount: float = 0.8, pair_strength: float = 1.0, discount: float = 0.7,
                    strength: float = 1.0, spelling_discount: float = 0.5, spelling_strength: float = 1.0) -> DataFrame:
    """Learn from the rows that are not ``held_out`` (a boolean column) and score every row of ``docs``.

    Returns doc_id, held_out, n_tokens (words and the end of the text), n_known (tokens
    seen in training), train_tokens, base_score (log10 probability under add-half
    smoothed token counts) and score (log10 probability under the model).  A null text
    is an empty one: only its end is scored.  Repeated rows each give a row.  Without
    any training rows every token is unknown and only the spelling prior scores.  Up to
    2**32 distinct words can be told apart; more are an error.
    """
    flagged = docs.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("flag"))
    blocks = code_documents(flagged, words_and_end, "lm-words")
    vocabulary, shards = vocabularies(blocks), shard_count(docs)
    counted = materialize(vocabulary.groupBy("shard").applyInArrow(
        _merge_words, "shard int, words array<binary>, counts binary, tokens bigint, known bigint"), "lm-counts")
    tokens, known = (int(x or 0) for x in counted.agg(F.sum("tokens"), F.sum("known")).first())
    context = docs.sparkSession.sparkContext

    def numbers(row: dict) -> np.ndarray:
        out = np.empty(len(row["words"]), WORD)
        if len(out) * shards > 1 << 32:
            raise ValueError("more than 2**32 distinct words")
        out["id"] = np.arange(len(out)) * shards + row["shard"]
        out["count"] = np.frombuffer(row["counts"], np.int64)
        return out

    restaurants = PairRestaurants(pair_discount, pair_strength)
    seatings = [restaurants.seat(blocks, answer_words(vocabulary, counted, numbers), shards, tokens, known, seat, seed)[1]]
    table = counted

    def seated(words: list[bytes], customers: np.ndarray, shard: int, sweep: int, state) -> tuple[np.ndarray, np.ndarray]:
        """Tables of each word in a sweep, and the chance that a new table serves it; the same at every call."""
        tables_before, spelling = state
        mass = (strength + discount * tables_before) * word_probability(words, spelling)
        return seat(customers, mass, discount, np.random.default_rng([seed, sweep, shard])), mass

    def chances(row: dict, customers: np.ndarray, learned: tuple) -> np.ndarray:
        """Of each word whatever comes before it, after a sweep."""
        sweep, state, scale, mass_of_unknown, total = learned
        seen = np.flatnonzero(customers)
        tables, mass = seated([row["words"][i] for i in seen], customers[seen], row["shard"], sweep, state)
        share = np.full(len(customers), mass_of_unknown)
        share[seen] = customers[seen] - discount * tables + scale * mass
        return share / (strength + total)

    states, sampled = [(known, Spelling.empty())], []
    for sweep in range(burn_in + samples):
        if sweep:
            last = context.broadcast(sampled[-1])
            seatings.append(restaurants.seat_again(
                seatings[-1], table, lambda row, last=last: chances(row, np.frombuffer(row["customers"], np.int64), last.value),
                shards, seat, [seed, sweep]))
        table = materialize(add_tables(table, seatings[-1]), "lm-customers")
        total = int(table.agg(F.sum("total")).first()[0] or 0)
        state = context.broadcast(states[-1])

        def open_tables(batches: Iterator[pa.RecordBatch], sweep=sweep, state=state) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    customers = np.frombuffer(row["customers"], np.int64)
                    seen = np.flatnonzero(customers)
                    if len(seen):
                        words = [row["words"][i] for i in seen]
                        tables, mass = seated(words, customers[seen], row["shard"], sweep, state.value)
                        pairs, starts = spell(words)
                        distinct, at = np.unique(pairs, return_inverse=True)
                        sent = np.bincount(at, np.repeat(tables, np.diff([*starts, len(pairs)])))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([-1, *distinct], pa.int64()),
                             pa.array([int(tables.sum()), *sent.astype(np.int64)], pa.int64()),
                             pa.array([mass.sum(), *np.zeros(len(sent))])], ["pair", "tables", "mass"])

        sent = (table.select("shard", "words", "customers").mapInArrow(open_tables, "pair bigint, tables bigint, mass double")
                .groupBy("pair").agg(F.sum("tables").alias("tables"), F.sum("mass").alias("mass"))
                .toPandas().sort_values("pair"))
        opened = int(sent["tables"].iloc[0]) if len(sent) else 0
        new_table = strength + discount * opened
        scale = new_table / (strength + discount * states[-1][0])  # the mass before the sweep to that after it
        of_known = scale * float(sent["mass"].iloc[0]) if len(sent) else 0.0
        sampled.append((sweep, states[-1], scale, max(new_table - of_known, 1e-9 * new_table), total))
        if sent.empty:
            break
        spelling = states[-1][1].resampled(sent["pair"].to_numpy()[1:], sent["tables"].to_numpy()[1:],
                                           spelling_discount, spelling_strength,
                                           np.random.default_rng([seed, sweep]))
        states.append((opened, spelling))
    kept = context.broadcast(sampled[burn_in:] or sampled)
    # What a block learns about each of its words in each kept sweep: its chance whatever comes before, and its share for that as a context.
    record = np.dtype([*WORD.descr, *((name, "<f4", (len(kept.value),)) for name in ("chance", "share"))])

    def learned(row: dict) -> np.ndarray:
        out = np.empty(len(row["words"]), record)
        out[["id", "count"]] = numbers(row)
        seated_in = [*row["earlier"], row]
        for i, state in enumerate(kept.value):
            customers, opened = (np.frombuffer(seated_in[state[0]][name], np.int64) for name in ("customers", "opened"))
            out["chance"][:, i] = chances(row, customers, state)
            out["share"][:, i] = restaurants.share_for_parent(opened, out["count"])
        return out

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        answers = right.sort_by("shard").to_pylist()  # those of words, then those of pairs
        parts = [np.frombuffer(x["answer"], record) for x in answers if x["shard"] < shards]
        own = np.concatenate([np.empty(0, np.float32)] + [unsqueeze(x["answer"], np.float32) for x in answers
                                                          if x["shard"] >= shards])
        out = []
        for row in left.to_pylist():
            training, starts, ends, slots, words = decode_block(row, parts)
            base = np.log10((words["count"] + 0.5) / (tokens + 0.5 * (known + 1)))
            out.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(~training), "n_tokens": ends - starts,
                "n_known": np.add.reduceat((words["count"] > 0)[slots].astype(np.int64), starts),
                "train_tokens": np.full(len(starts), tokens, np.int64), "base_score": np.add.reduceat(base[slots], starts),
                "score": np.add.reduceat(np.log10(restaurants.probability(slots, words, own)), starts)}))
        return pa.concat_tables(out)

    own = restaurants.own(seatings[0], seatings[burn_in:] or seatings, shards)
    answers = answer_words(vocabulary, table, learned).unionByName(own)
    return (blocks.select("block", "doc_ids", "flags", "ends", "slots", "shard_of").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(
                score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                       "base_score double, score double"))
