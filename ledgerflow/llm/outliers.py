"""Quality rules by robust multivariate outliers per language and source.

Each text becomes a short vector of shares: repeated words, symbols, capitals, other
punctuation, repeated lines, and word length.  Within each language and source, the
minimum covariance determinant gives a centre and a scatter that junk cannot pull
towards itself: concentration steps keep the three quarters of the texts that lie
nearest and estimate from those alone.  A text is rejected when its Mahalanobis
distance is beyond what any well-written text reaches.

All counts and steps are aggregates over the whole table.  A large source is combined
before the shuffle like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.minhash import WordHashes
from ledgerflow.session import materialize

SYMBOLS = b"#*$%&|<>"
FEATURES = ("repeats", "symbols", "capitals", "marks", "lines", "length")
#: Standard deviation of each feature that a source is taken to have before its texts are seen; it weighs as much as ``FEW`` texts.
LEAST_SPREAD = (0.15, 0.04, 0.06, 0.12, 0.15, 0.25)
FEW = 30
#: What chance alone moves the features of a short text by, however alike the texts of its source are.
NOISE = (0.12, 0.008, 0.012, 0.048, 0.09, 0.125)
CORE = 0.75  # share of the texts that the estimates rest on
WIDEN = 1.35  # scatter of normal data over that of its central three quarters, in six dimensions
FARTHEST = 27.9  # squared distance that one in ten thousand normal vectors of six features exceeds
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in SYMBOLS)
_UPPER = bytes(range(65, 91))


def word_statistics(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, capitals and other ASCII marks of a UTF-8 text."""
    words = text.split()
    joined = b"".join(words)
    code_points = len(joined) - len(joined.translate(None, bytes(range(0x80, 0xC0)))) if not joined.isascii() else 0
    repeated = 0
    if len(words) > 3:
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        window = np.zeros(len(h) - 2, np.uint64)
        for i in range(3):
            window = (window ^ h[i:i + len(window)]) * np.uint64(0x9E3779B97F4A7C15)
            window ^= window >> np.uint64(29)
        _, at, count = np.unique(window, return_inverse=True, return_counts=True)
        twice = np.concatenate([[False, False], count[at] > 1, [False, False]])
        repeated = int((twice[2:] | twice[1:-1] | twice[:-2]).sum())
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
    return (len(words), len(joined) - code_points, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(joined) - len(joined.translate(None, _UPPER)),
            len(joined) - len(joined.translate(None, _MARKS)), len(lines))


_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines")


def _measured(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [word_statistics(t or b"", hashes) for t in batch["text"].cast(pa.binary()).to_pylist()]
            found = np.array(rows, np.int64).reshape(-1, len(_STATISTICS)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], batch["source"], *map(pa.array, found)],
                                             ["doc_id", "lang", "source", *_STATISTICS])

    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in _STATISTICS)
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(measure, schema)


def _features() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [F.col("n_repeat_words") / words, F.least(F.col("n_symbols") / words, F.lit(2.0)),
            F.col("n_capitals") / chars, F.least(F.col("n_marks") / words, F.lit(2.0)),
            F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.log(chars / words)]


def _estimate(rows: DataFrame) -> DataFrame:
    """Centre and inverse scatter of each group from the sums over ``rows`` (group_key, f0 ... f5)."""
    p = len(FEATURES)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    sums = rows.groupBy("group_key").agg(
        F.count("*").alias("n"), *[F.sum(f"f{i}").alias(f"s{i}") for i in range(p)],
        *[F.sum(F.col(f"f{i}") * F.col(f"f{j}")).alias(f"s{i}_{j}") for i, j in pairs])

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        assumed, noise = np.diag(np.square(LEAST_SPREAD)), np.diag(np.square(NOISE))
        for batch in batches:
            n = batch["n"].to_numpy(float)
            centre = batch[[f"s{i}" for i in range(p)]].to_numpy() / n[:, None]
            scatter = np.zeros((len(n), p, p))
            for i, j in pairs:
                scatter[:, i, j] = scatter[:, j, i] = batch[f"s{i}_{j}"] / n - centre[:, i] * centre[:, j]
            inverse = np.linalg.inv(WIDEN * scatter + noise + assumed * (FEW / (n + FEW))[:, None, None])
            yield pd.DataFrame({"group_key": batch["group_key"], "centre": list(centre),
                                "inverse": list(inverse.reshape(len(n), -1))})

    return materialize(sums.mapInPandas(
        invert, "group_key string, centre array<double>, inverse array<double>"), "scatter")


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance from the centre of the row's group."""
    p = len(FEATURES)
    off = [F.col(f"f{i}") - F.col("centre")[i] for i in range(p)]
    square = sum((off[i] * off[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))
    return rows.join(estimates, "group_key", "left").withColumn("distance", square).drop("centre", "inverse")


def quality_verdicts(docs: DataFrame, steps: int = 3) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, lang, source, text; other columns are ignored).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in three-word windows that occur
    twice or more), base_failed (under 50 words, or over half of them repeated) and kept.
    Rows that fail the base rules are rejected and do not count in the estimates.  A null
    text has no words.  Null languages and sources form groups of their own, and in a group
    of a few texts the least spreads decide, in a large one its own scatter.  Repeated rows each give a row.
    """
    key = F.concat_ws("|", *[F.coalesce(F.length(c), F.lit(-1)) for c in ("lang", "source")],
                      F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = materialize(_measured(docs).withColumn("group_key", key).withColumn("base_failed", failed)
                        .withColumns({f"f{i}": f.cast("double") for i, f in enumerate(_features())}), "text-statistics")
    fit = stats.where("not base_failed").select("group_key", *[f"f{i}" for i in range(len(FEATURES))])
    medians = fit.groupBy("group_key").agg(
        F.array(*[F.percentile_approx(f"f{i}", 0.5) for i in range(len(FEATURES))]).alias("centre"))
    start = [float(x) for x in np.diag(1 / np.square(LEAST_SPREAD)).reshape(-1)]
    estimates = materialize(medians.withColumn("inverse", F.lit(start)), "scatter")
    for _ in range(steps):
        placed = _distance(fit, estimates)
        limits = materialize(placed.groupBy("group_key").agg(
            F.percentile_approx("distance", CORE, F.lit(1000)).alias("limit")), "core-limits")
        estimates = _estimate(placed.join(limits, "group_key").where("distance <= limit"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(False))
    return _distance(stats, estimates).select("doc_id", *_STATISTICS[:5], "base_failed", kept.alias("kept"))
