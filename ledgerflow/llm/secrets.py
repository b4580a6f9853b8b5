"""Secrets in texts: known shapes, and strings that look random in a sliding window.

Only DataFrame expressions.  Known shapes are assignments to names like ``password``,
access keys and long hexadecimal strings.  Any other long unbroken string is a
candidate.  A window slides over it, adding the character that enters to the counts
and taking off the one that leaves, and the string is a secret when the Shannon
entropy of some window exceeds the limit of its character class.  Strings on the
allow-list are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name, pattern, the group whose length counts, and its least length.
SHAPES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Found in every text that holds the shape: a name in lower case, or an unbroken string.  One search for these spares most
#: texts the slower searches for the shapes.
NAMES = ("passw", "secret", "token", "api")
UNBROKEN = r"[A-Za-z0-9+/_=-]{20}"
#: Unbroken strings.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes, most special first, with the entropy in bits that a window of 20 must exceed.  No window of 20 has
#: more than 4.33; without digits the limit is near it, as long words and paths reach 4.
CLASSES = ((r"^[0-9_=-]*$", 3.05), (r"^[0-9a-fA-F-]*$", 3.0), (r"^[^0-9]*$", 4.05), (r"^[a-z0-9_-]*$|^[A-Z0-9_-]*$", 3.5), (r"", 3.7))
#: Not secret: identifiers in the 8-4-4-4-12 form, counting sequences, and placeholders.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|0123456789|abcdefghij|example|placeholder|x{8}"

_SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def locate(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans, in code points, of the leftmost matches that do not overlap and whose ``group`` is long enough."""
    between = F.split(text, pattern, -1)
    found = F.arrays_zip(F.slice(between, F.lit(1), F.size(between) - 1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(seen: Column, m: Column) -> Column:
        begin = seen["at"] + F.length(m["before"])
        end = begin + F.length(m["whole"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= least, F.concat(seen["spans"], F.array(span)))
                        .otherwise(seen["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda seen: seen["spans"])).otherwise(
        F.array().cast(_SPAN))


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits, of any window of ``value`` (ASCII, at least as long as the window)."""
    part = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(codes: Column, seen: Column, i: Column) -> Column:
        enters = codes[i]
        leaves = F.when(i >= WINDOW, codes[i - WINDOW]).otherwise(F.lit(-1))
        more, less = seen["counts"][enters], F.when(i >= WINDOW, seen["counts"][leaves]).otherwise(F.lit(0))
        changed = F.when(enters == leaves, F.lit(0.0)).otherwise(
            part(more + 1) - part(more) + part(less - 1) - part(less))
        total = seen["sum"] + changed
        counts = F.when(enters == leaves, seen["counts"]).otherwise(F.transform(
            seen["counts"], lambda n, c: n + (c == enters).cast("int") - (c == leaves).cast("int")))
        entropy = F.when(i >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(seen["best"], entropy).alias("best"))

    # As the only element of an array, the codes are worked out once and not at every step of the window.
    codes = F.array(F.transform(F.split(value, ""), lambda c: F.ascii(c)))
    return F.transform(codes, lambda c: F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, lambda seen, i: slide(c, seen, i),
                                                    lambda seen: seen["best"]))[0]


def secret_spans(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``docs`` (text): spans of start, rank, kind and end, by start and then kind.

    Kinds are assign, access, hex and entropy.  Strings that a known shape already covers
    are not reported again as entropy.  A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    named = lower.contains(NAMES[0])
    for name in NAMES[1:]:
        named = named | lower.contains(name)
    marked = docs.withColumns({"_named": named, "_unbroken": text.rlike(UNBROKEN)})

    def where(possible: str, spans: Column) -> Column:
        return F.when(F.col(possible), spans).otherwise(F.array().cast(_SPAN))

    known = [where("_named" if kind == "assign" else "_unbroken", locate(text, p, group, least, rank, kind))
             for rank, (kind, p, group, least) in enumerate(SHAPES)]
    found = marked.withColumns({"_known": F.concat(*known), "_long": where(
        "_unbroken", locate(text, CANDIDATE, 0, WINDOW, len(SHAPES), "entropy"))})

    def random(span: Column) -> Column:
        value = F.substring("text", (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))
        limit = F.coalesce(*[F.when(value.rlike(p), F.lit(most)) for p, most in CLASSES])
        new = ~F.exists("_known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return new & ~value.rlike(ALLOWED) & (highest_entropy(value) > limit)

    return (found.withColumn("secrets", F.array_sort(F.concat("_known", F.filter("_long", random))))
            .drop("_known", "_long", "_named", "_unbroken"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of kind:start:end of the known
    shapes, joined by commas) and spans (the same for all secrets, as text).
    """
    found = secret_spans(docs.select("doc_id", "text"))
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["rank"] < len(SHAPES))
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("bigint")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(SHAPES)],
                        F.sha2(write(known).cast("binary"), 256).alias("base_sha256"), write("secrets").alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; the other columns stay, null texts stay null."""
    part = lambda start, end: F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))

    def cover(seen: Column, s: Column) -> Column:
        new = F.when(s["start"] >= seen["at"], F.concat(seen["done"], part(seen["at"], s["start"]), F.lit(mark))).otherwise(seen["done"])
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), new.alias("done"))

    clean = F.aggregate("secrets", begin, cover, lambda seen: F.concat(
        seen["done"], part(seen["at"], F.length("text").cast("bigint"))))
    return (secret_spans(docs).withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text")))
            .drop("secrets"))
