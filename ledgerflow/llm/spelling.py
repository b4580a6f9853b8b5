"""Spelling variants: words one edit apart, each led to the spelling that people mostly use.

Words at most one edit apart share all their letters outside a short stretch.  So every
word is listed once for each such stretch, under the letters around it, and a list is
sorted by the stretch.  A list is searched with the edit matrix of a word against the
sorted entries: entries with a common prefix share the matrix rows of that prefix, rows
are kept in a band one cell wide on either side of the diagonal, and once all cells of a
row exceed one edit, every entry with that prefix is skipped.  Numpy does this for many
words at once, one letter of the entries after the other.

The words of a list differ in ``WINDOW`` letters and one inserted letter at most (in an
eighth of their letters, where they are long), so lists stay small for any amount of text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import materialize

WINDOW = 3  # letters in which the words of a list may differ
MOST_WINDOWS = 8  # a longer word has wider windows instead of more
TABLE_WORDS = 1 << 18  # distinct words that a task counts before it hands them on
LIST_ROWS = 1 << 16  # list entries that a task searches together
QUERIES = 1 << 13


def count_words(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """How often each word of at least ``least_length`` letters occurs in the texts: word, n.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lowered.
    """
    run = rb"[a-z\xc0-\xff]{%d,}" % least_length

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(run).findall, Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in seen], pa.string()),
                                               pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:  # one byte for each letter of a word, "?" for what no word holds
                seen.update(find((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(seen) >= TABLE_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def word_lists(words: DataFrame, least_length: int) -> DataFrame:
    """Every word under the letters around each of its windows: around, width, middle, n.

    A list is for words of one length and of one letter more.  A word of ``length``
    letters therefore stands in the lists of ``length`` and of ``length - 1``.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= least_length)
    windows = F.least(F.ceil(F.col("size") / WINDOW), F.lit(MOST_WINDOWS)).cast("int")
    cut = (sized.withColumn("windows", windows).withColumn("at", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
           .withColumn("start", F.expr("int(at * size div windows)"))
           .withColumn("after", F.expr("int(size - (at + 1) * size div windows)")))
    return cut.select(F.expr("concat(size, ' ', left(word, start), '|', right(word, after))").alias("around"),
                      F.expr("size - start - after").alias("width"),
                      F.expr("substring(word, start + 1, length(word) - start - after)").alias("middle"), "n")


def one_edit_apart(group_end: np.ndarray, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                   first: int, until: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a row from ``first`` to ``until`` and a later row of its group, one edit apart.

    ``codes[starts[i]:starts[i] + sizes[i]]`` are the letters of row i; the rows of a
    group stand together and in order.  The third array tells where the later row is the
    earlier one with a letter added at its end.
    """
    last = len(codes) - 1

    def letter(row: np.ndarray, at: int, none: int) -> np.ndarray:
        inside = (sizes[row] > at) & (at >= 0)
        return np.where(inside, codes[np.minimum(starts[row] + at, last)], none)

    rows = np.arange(first, group_end[until - 1])
    shared = np.append(False, group_end[rows[1:]] == group_end[rows[:-1]])  # with the row before: the group, then a prefix
    query = np.arange(first, until)
    query = query[query + 1 < group_end[query]]
    lo, hi = query + 1, group_end[query]
    # Cells of the matrix row left of the diagonal, on it and right of it; `before`: on it, one row earlier.
    left, here, right = (np.full(len(query), x, np.int8) for x in (2, 0, 1))
    before, depth, found = here, 0, []
    while len(query):
        code = letter(rows, depth, 0)
        differs = np.append(False, code[1:] != code[:-1])
        cuts = np.flatnonzero(shared & differs) + first
        shared &= ~differs
        # Cut each range of entries into those that go on with the same letter.
        a, b = np.searchsorted(cuts, lo, "right"), np.searchsorted(cuts, hi, "left")
        parts = b - a + 1
        of = np.repeat(np.arange(len(query)), parts)
        part = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        padded = np.append(cuts, 0)
        at = a[of] + part
        lo, hi = np.where(part == 0, lo[of], padded[at - 1]), np.where(part == parts[of] - 1, hi[of], padded[np.minimum(at, len(cuts))])
        query, left, here, right, before = query[of], left[of], here[of], right[of], before[of]
        added = code[lo - first]
        rest = sizes[query] - depth
        edits = np.select([rest == -1, rest == 0, rest == 1], [left, here, right], 2)
        hit = (added == 0) & (edits == 1)
        found.append((query[hit], lo[hit], (rest[hit] == -1) & (before[hit] == 0)))
        new_left = np.minimum(left + (letter(query, depth - 1, -1) != added), here + 1)
        new_here = np.minimum(np.minimum(here + (letter(query, depth, -1) != added), right + 1), new_left + 1)
        new_right = np.minimum(right + (letter(query, depth + 1, -1) != added), new_here + 1)
        on = (added != 0) & (np.minimum(np.minimum(new_left, new_here), new_right) <= 1)
        query, lo, hi, before = query[on], lo[on], hi[on], here[on]
        left, here, right = (np.minimum(x[on], 2).astype(np.int8) for x in (new_left, new_here, new_right))
        depth += 1
    if not found:
        return np.empty(0, int), np.empty(0, int), np.empty(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found))


def search_lists(lists: pa.Table) -> pa.RecordBatch:
    """The near words found in whole lists, sorted by around and middle.

    Returns word, n_near, form and form_n: for each word its number of near words in a
    list and the most frequent one.  Words tied for that have a row each, of which only
    the first counts the near words.
    """
    lists = lists.combine_chunks()
    around, middle, n = (lists[c].combine_chunks() if isinstance(lists[c], pa.ChunkedArray) else lists[c]
                         for c in ("around", "middle", "n"))
    n, width, total = n.to_numpy(), lists["width"].to_numpy(), len(lists)
    new = np.append(True, pc.not_equal(around[1:], around[:-1]).to_numpy(zero_copy_only=False))
    bounds = np.append(np.flatnonzero(new), total)
    group_end = np.repeat(bounds[1:], np.diff(bounds))
    sizes = pc.utf8_length(middle).to_numpy().astype(np.int64)
    codes = np.frombuffer("".join(middle.to_pylist()).encode("latin-1") or b"\0", np.uint8).astype(np.int16)
    starts = np.cumsum(sizes) - sizes
    found, first = [], 0
    while first < total:
        until = min(first + QUERIES, total)
        found.append(one_edit_apart(group_end, codes, starts, sizes, first, until))
        first = until
    i, j, at_end = (np.concatenate(x) for x in zip(*found))
    # A pair of longer words has lists of its own.  A letter added at the end of a window belongs to the next window.
    own = np.minimum(sizes[i], sizes[j]) == width[i]
    own[at_end] &= pc.ends_with(around.take(pa.array(i[at_end])), "|").to_numpy(zero_copy_only=False)
    word, near = np.concatenate([i[own], j[own]]), np.concatenate([j[own], i[own]])
    order = np.lexsort([-n[near], word])
    word, near = word[order], near[order]
    leads = np.append(True, word[1:] != word[:-1])[:len(word)]
    heads = np.flatnonzero(leads)
    counts = np.diff(np.append(heads, len(word)))
    best = n[near] == np.repeat(n[near[heads]], counts)
    n_near = np.zeros(len(word), np.int64)
    n_near[heads] = counts

    def text(rows: np.ndarray) -> pa.Array:
        left_right = pc.split_pattern(pc.replace_substring_regex(around.take(pa.array(rows)), "^[0-9]+ ", ""), "|")
        return pc.binary_join_element_wise(pc.list_element(left_right, 0), middle.take(pa.array(rows)),
                                           pc.list_element(left_right, 1), "")

    return pa.RecordBatch.from_arrays([text(word[best]), pa.array(n_near[best]), text(near[best]), pa.array(n[near[best]])],
                                      ["word", "n_near", "form", "form_n"])


def near_words(words: DataFrame, least_length: int = 7) -> DataFrame:
    """``words`` (word, n) with n_near, form and form_n: the number of words one edit away and the most frequent of them.

    Ties go to the smaller word in code-point order.  Without near words n_near is 0 and
    the others are null.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < LIST_ROWS:
                continue
            table = pa.Table.from_batches(held)
            around = table["around"].combine_chunks()
            whole = pc.index(pc.equal(around, around[-1]), True).as_py()  # the last list may go on
            if whole:
                yield search_lists(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held and sum(map(len, held)):
            yield search_lists(pa.Table.from_batches(held))

    found = (word_lists(words, least_length).repartition("around").sortWithinPartitions("around", "middle")
             .mapInArrow(search, "word string, n_near bigint, form string, form_n bigint"))
    ranked = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))
    none = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("string").alias("form"),
                        F.lit(None).cast("bigint").alias("form_n"))
    return (none.unionByName(found, allowMissingColumns=True).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(ranked).alias("best"))
            .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with the more usual spelling that it probably stands for.

    Returns word, form, root, n, n_near and form_n.  ``form`` is the most frequent word one
    inserted, deleted or replaced letter away, if it is at least ``ratio`` (over 1) times as
    frequent, else null.  ``root`` follows the forms to the last; a word without a form is
    its own root.  Words shorter than ``least_length`` or rarer than ``least_count`` are
    left out.  A null text is an empty one.  Repeated rows count each time; an empty table
    gives no words; other columns are ignored.
    """
    words = materialize(count_words(docs, least_length).where(F.col("n") >= least_count), "words")
    near, usual = near_words(words, least_length), F.col("form_n") >= ratio * F.col("n")
    words_out = materialize(near.select("word", "n", "n_near", F.when(usual, F.col("form")).alias("form"),
                                        F.when(usual, F.col("form_n")).alias("form_n")), "near-words")
    top = words_out.agg(F.max("n")).first()[0] or 1
    longest = math.log(max(top / least_count, 1)) / math.log(ratio) + 1  # counts grow by `ratio` with each step
    led = words_out.where(F.col("form").isNotNull())
    roots = led.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):  # each join doubles the steps taken
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                            "word-roots")
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return (words_out.where(F.col("form").isNull()).withColumn("root", F.col("word")).select(columns)
            .unionByName(led.join(roots, "word").select(columns)))
