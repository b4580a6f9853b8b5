"""Pages, archives and conversations; all of them are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from ledgerflow.llm import chat, fixity, main_text

PAGES = "page_id long, url string, html string"


def test_marked_article_without_the_rest(rows):
    page = ("<html><head><title>T</title><script>if (a</b>) '<p>'</script></head><nav><a>Home</a></nav><!-- <p>no --><article>"
            "<h1>Head</h1><p>One &amp;\n two<br>three <b>bo</b>ld<p>Four<form>no</form><aside>no</aside>"
            "<div class='reader comments'><div>no</div></div></article><footer>no</footer>")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(
        rows([(1, "http://a.example/", page), (1, "http://a.example/", page), (2, None, None), (3, "", "")], PAGES, "blocks")).collect()}
    text = "Head\n\nOne & two three bold\n\nFour"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_unmarked_pages_lose_what_their_host_repeats(rows):
    menu, legal = "Home News Sport Weather Video Travel Music More", "All rights reserved by a company that never was"
    story = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    pages = [(i, f"http://a.example/{i}", f"<div>{menu}</div><div>{story(i)}</div><div>{legal}</div>") for i in range(4)]
    got = main_text.main_text(rows(pages + [(9, "http://b.example/", f"<div>{menu}</div>")], PAGES, "host")).collect()
    assert {r.page_id: r.text for r in got} == {i: story(i) for i in range(4)} | {9: menu}


def test_two_addresses_of_an_unmarked_article_keep_it(rows):
    menu = "Home News Sport Weather Video Travel Music More"
    story = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    page = lambda i: f"<div>{menu}</div><div>{story(i)}</div>"
    pages = [(1, "http://a.example/1", page(1)), (2, "http://a.example/1?from=menu", page(1)), (3, "http://a.example/3", page(3))]
    got = main_text.main_text(rows(pages, PAGES, "host")).collect()
    assert {r.page_id: r.text for r in got} == {1: story(1), 2: story(1), 3: story(3)}


def test_copies_that_differ_in_a_line_keep_their_article(rows):
    story = " ".join(f"w{k}" for k in range(40))
    page = lambda last: f"<div>{story}</div><div>{last}</div>"
    pages = [(1, "http://a.example/1", page("printed on Monday")), (2, "http://a.example/2", page("printed on Tuesday"))]
    got = {r.page_id: r.text for r in main_text.main_text(rows(pages, PAGES, "story")).collect()}
    assert got == {1: f"{story}\n\nprinted on Monday", 2: f"{story}\n\nprinted on Tuesday"}


def test_wrappers_with_misleading_names_keep_the_page():
    text = " ".join(f"w{k}" for k in range(40))
    for page in (f"<div class='page has-sidebar'><p>{text}</p><div class=sidebar>no</div></div>", f"<form><nav>no</nav><p>{text}</p></form>",
                 f"<form><div class=menu>no</div><article><p>{text}</p></article></form>", f"<nav><p>{text}</p>",
                 f"<p title=don't>{text}</p><p class='a>b'></p>", "<form>" * 50 + f"<p>{text}</p>"):
        assert main_text.page_blocks(page)[1] == [text], page
    for page in ("<nav>Home News Sport</nav>", f"<article></article><div class=comments>{text}</div>", "<footer>all</footer>"):
        assert main_text.page_blocks(page)[1] == [], page


def test_repeated_runs_equal_a_search_through_all_pages(rows):
    rng = random.Random(8)
    lines = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(50)) for _ in range(12)) for _ in range(6)]
    pages = []
    for i in range(40):
        blocks = [" ".join(f"p{i}b{b}w{k}" for k in range(30)) for b in range(3)] + rng.sample(lines, 3)
        rng.shuffle(blocks)
        pages.append((i, f"http://h{i % 3}.example/{i}", blocks))
    got = main_text.main_text(rows([(i, u, "".join(f"<p>{b}</p>" for b in blocks)) for i, u, blocks in pages], PAGES)).collect()

    def elsewhere(i, url, block):
        return any(j != i and u.split("/")[2] == url.split("/")[2] and block in other for j, u, other in pages)

    assert {r.page_id: r.text for r in got} == {i: "\n\n".join(b for b in blocks if not elsewhere(i, u, b)) for i, u, blocks in pages}


def test_damage_is_found_by_descending(rows):
    schema = "archive string, record_id long, content string"
    data = [(f"f{i % 3}", i, f"record {i} " * 50) for i in range(300)] + [("f9", 1, None), (None, 1, ""), ("f9", 2, "same"), ("f9", 2, "same")]
    copy = [(a, i, c[:-1] + "?" if i == 77 else c) for a, i, c in data if i != 150] + [("f2", 999, "new")]
    args = dict(range_bytes=2000)
    got = fixity.damaged_records(rows(data, schema, "node"), rows(copy, schema, "node"), **args).collect()
    assert {(r.archive, r.record_id, r.state) for r in got} == {("f2", 77, "changed"), ("f0", 150, "missing"), ("f2", 999, "added")}
    assert fixity.damaged_records(rows(data, schema), rows(data, schema), **args).count() == 0
    empty = [("f1", 1000 + i, "") for i in range(50)]
    got = fixity.damaged_records(rows(data + empty, schema), rows(data + empty[:-1], schema), **args).collect()
    assert [(r.archive, r.record_id, r.state) for r in got] == [("f1", 1049, "missing")]
    assert fixity.damaged_records(rows([], schema), rows([], schema), **args).count() == 0


def test_offsets_are_the_lengths_before(rows):
    data = [(a, i, "é" * (i % 5)) for a in ("a", "b", None) for i in range(40)]
    got = fixity.record_hashes(rows(data, "archive string, record_id long, content string", "begin")).collect()
    assert len(got) == len(data)
    assert all(r.offset == sum(2 * (i % 5) for i in range(r.record_id)) for r in got)


def test_chat_reads_back_whatever_the_texts_hold(rows):
    # Made-up turns that imitate the template's own marks.
    data = [(1, 0, "system", ""), (1, 1, "user", "\\### <|end|> \\|"), (1, 2, "user", "<|role:assistant|>x"), (1, 3, "assistant", "<"),
            (1, 4, "assistant", "|\\\\|<|<\\|é"), (2, None, None, None), (2, 1, "a|>b\\", "t"), (2, 1, "a|>b\\", "t"), (2, 1, "assistant", "z")]
    turns = rows(data, "conv_id long, turn long, role string, text string", "formatted")
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(data, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    for r in chat.conversation_digests(turns).collect():
        told = "".join(f"{role}\n{text}\n" for role, text in expected[r.conv_id])
        learned = "".join(text for role, text in expected[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(expected[r.conv_id]), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    merged = {r.conv_id: r.formatted for r in chat.format_conversations(turns).collect()}
    assert merged[1].count("<|role:") == 3
