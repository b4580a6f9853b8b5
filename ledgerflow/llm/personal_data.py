"""Personal data in texts, learned from labelers that vote instead of from labelled rows.

Exact shapes (email, ip, card, phone) always count.  Looser candidates, such as a local
phone number or an address written with "(at)", are judged: a regular expression, a
gazetteer of endings and number ranges, the layout and the words before the span each
vote or abstain.  Expectation maximisation estimates how reliable each labeler is from
how they agree, and its posteriors train a logistic span classifier.  It also sees what
no labeler looks at, the number of digits and of their groups, and has the last word on
candidates.  A number that fails the checksum of cards is no candidate for one.

The texts are read once.  Both models are fitted on counts of vote and feature
patterns over all documents, of which there are a few thousand at most.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# A match can begin where a run of its characters begins, or where the last match ended.
EXACT = {
    "email": regex.compile(rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
    "ip": regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "email": regex.compile(rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)+"),
    "card": regex.compile(r"(?<![0-9.+-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![0-9.-])"),
    "phone": regex.compile(r"(?<![\w+.-])\(?[0-9]{2,4}[)\x20.-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w.-])"),
}
# Common endings of mail domains, first digits of card issuers, and words that announce each kind.
ENDINGS = frozenset("com org net edu gov io co info de fr es uk eu us".split())
ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
CUES = {
    "email": regex.compile(r"(?i)\b(?:e-?mail|contact|write|correo|courriel|kontakt)\b"),
    "ip": regex.compile(r"(?i)\b(?:ip|host|server|address|client|login)\b"),
    "card": regex.compile(r"(?i)\b(?:card|visa|mastercard|credit|tarjeta|carte|karte)\b"),
    "phone": regex.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|teléfono|téléphone)\b"),
}
LABELERS = ("shape", "gazetteer", "layout", "context")
SIZES = ("digits", "groups")  # what the classifier sees besides the votes
MOST_DIGITS, MOST_GROUPS = 19, 5


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def holds(kind: str, found: str) -> bool:
    """Whether an exact match also has the numbers that its kind allows."""
    digits = [c for c in found if "0" <= c <= "9"]
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn("".join(digits))
    return kind == "email" or 8 <= len(digits) <= 15


def votes(kind: str, found: str, before: str, exact: bool) -> tuple[int, ...]:
    """Of each labeler: 1 for personal data, -1 against, 0 for no opinion; then the sizes."""
    digits = "".join(c for c in found if "0" <= c <= "9")
    known = {"email": found.rstrip(")]").rpartition(".")[2].strip().lower() in ENDINGS,
             "ip": not found.startswith(("0.", "127.", "255.")), "card": digits.startswith(ISSUERS),
             "phone": len(digits) in (10, 11, 12)}[kind]
    groups = regex.findall("[0-9]+", found)
    laid = {"email": " " not in found, "ip": len(found) >= 8, "card": len(groups) == 1 or {len(g) for g in groups[:-1]} == {4},
            "phone": len(groups[-1]) == 4 if groups else False}[kind]
    return (1 if exact else 0, 1 if known else -1, 1 if laid else -1, 1 if CUES[kind].search(before) else 0,
            min(len(digits), MOST_DIGITS), min(len(groups), MOST_GROUPS))


def find_spans(text: str) -> list[tuple[int, int, int, bool, tuple[int, ...]]]:
    """Kind (by place in ``KINDS``), start, end, whether exact, and votes: exact spans and candidates beside them."""
    exact = [(k, m.start(), m.end()) for k, kind in enumerate(KINDS) if kind != "email" or "@" in text
             for m in EXACT[kind].finditer(text) if holds(kind, m[0])]
    spans = [(*s, True) for s in exact]
    for kind, pattern in LOOSE.items():
        if kind == "email" and "at)" not in text and "at]" not in text:
            continue
        taken = sorted((a, b) for _, a, b, _ in spans)
        starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        for m in pattern.finditer(text):
            if kind == "card" and not luhn(regex.sub("[^0-9]", "", m[0])):
                continue
            before = bisect_left(starts, m.end())  # spans that begin before this one ends
            if not before or ends[before - 1] <= m.start():
                spans.append((KINDS.index(kind), m.start(), m.end(), False))
    return [(k, a, b, e, votes(KINDS[k], text[a:b], text[max(0, a - 40):a], e)) for k, a, b, e in sorted(spans)]


def labeler_posteriors(patterns: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """The chance that a span of each vote pattern is personal data, for patterns with their number ``n``.

    Expectation maximisation over the labelers' answers, taken as independent given the truth.
    """
    v, n = patterns[list(LABELERS)].to_numpy(), patterns["n"].to_numpy(float)
    truth = np.clip(0.5 + 0.2 * v.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((len(v), 2))
        for y, weight in enumerate((n * (1 - truth), n * truth)):
            score[:, y] = np.log(weight.sum() + 1)
            for j in range(v.shape[1]):
                for answer in (-1, 0, 1):
                    hit = v[:, j] == answer
                    score[hit, y] += np.log((weight[hit].sum() + 1) / (weight.sum() + 3))
        truth = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
    return truth


def design(patterns: pd.DataFrame) -> np.ndarray:
    """Features of the span classifier: kind, each labeler's answer for and against, and the sizes for each kind."""
    kinds = patterns["kind"].to_numpy()[:, None] == np.arange(len(KINDS))
    v = patterns[list(LABELERS)].to_numpy()
    sizes = patterns[list(SIZES)].to_numpy() / (MOST_DIGITS, MOST_GROUPS)
    return np.hstack([kinds, v > 0, v < 0, *(kinds * sizes[:, [i]] for i in range(len(SIZES)))]).astype(float)


def fit_classifier(patterns: pd.DataFrame, truth: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a ridge logistic regression on the posteriors, by Newton steps."""
    x, n = design(patterns), patterns["n"].to_numpy(float)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(len(w)), x.T @ (n * (truth - p)) - w)
    return w


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, the number of exact spans of each kind (n_email, n_ip, n_card,
    n_phone), base_sha256 (of kind:start:end of the exact spans by kind and start, joined by
    commas) and spans (the same for all spans, as text).  Offsets are code points.  A null
    text is an empty one, and repeated rows each give a row.
    """
    fields = ["kind", "start", "end", "exact", *LABELERS, *SIZES]
    span = pa.struct([(f, pa.bool_() if f == "exact" else pa.int64()) for f in fields])
    sql = "array<struct<" + ",".join(f"{f}:{'boolean' if f == 'exact' else 'bigint'}" for f in fields) + ">>"
    digit_or_at = regex.compile(rb"[0-9@]|[(\[]at[)\]]")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = find_spans(text.decode()) if text and digit_or_at.search(text) else []
                rows.append([dict(zip(fields, (k, a, b, e, *v))) for k, a, b, e, v in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(span))], ["doc_id", "found"])

    found = materialize(docs.select("doc_id", "text").mapInArrow(search, f"doc_id bigint, found {sql}"), "span-votes")
    patterns = (found.select(F.explode("found").alias("s")).groupBy("s.kind", *[f"s.{x}" for x in (*LABELERS, *SIZES)])
                .agg(F.count("*").alias("n")).toPandas())
    weights = fit_classifier(patterns, labeler_posteriors(patterns)) if len(patterns) else None

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = lambda spans: ",".join(f"{KINDS[s['kind']]}:{s['start']}:{s['end']}" for s in spans)
        for batch in batches:
            counts, digests, written = [], [], []
            for spans in batch["found"].to_pylist():
                exact = [s for s in spans if s["exact"]]
                kept = spans
                if len(exact) < len(spans):
                    chosen = design(pd.DataFrame(spans)) @ weights > 0
                    kept = [s for s, yes in zip(spans, chosen) if yes or s["exact"]]
                counts.append([sum(s["kind"] == k for s in exact) for k in range(len(KINDS))])
                digests.append(hashlib.sha256(write(exact).encode()).hexdigest())
                written.append(write(kept))
            columns = np.array(counts, np.int64).reshape(-1, len(KINDS)).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns), pa.array(digests, pa.string()), pa.array(written, pa.string())],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return found.mapInArrow(finish, "doc_id bigint, " + ", ".join(f"n_{k} bigint" for k in KINDS)
                            + ", base_sha256 string, spans string")
