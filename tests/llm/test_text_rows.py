"""Row-wise operators on small, odd rows against the plainest version of each."""

import json
import os
import re
import time

import pytest

from tenantline.llm import contamination, extraction, language, pii, tokens, urls

DOCS = "doc_id long, text string, id string, spans int"  # with columns that clash with results
ODD = [None, "", " \n\t ", "x"]


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def table(spark, texts):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in enumerate(texts)], DOCS)


def test_token_counts_equal_the_library(spark, words):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, words(3000), "a" * 3000, "don't  stop\n\n 12³ ½ naïve — 漢字 🙂", "a<|endoftext|> b<|endoftext|>", words(5), words(5)]
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert rows_of(tokens.count_tokens(table(spark, texts), path)) == sorted(expected, key=str)
    assert tokens.count_tokens(table(spark, []), path).count() == 0


def test_token_counts_need_a_byte_level_vocabulary():
    with pytest.raises(ValueError):
        tokens.MergeTable(json.loads('{"model": {"type": "Unigram", "vocab": [], "merges": []}}'))


# Addresses and numbers here are made up for the test.
@pytest.mark.parametrize(("text", "kind", "found"), [
    ("write to ann.lee@mail.example.org now", "email", "ann.lee@mail.example.org"),
    ("write to ann dot lee at mail dot org now", "email", "ann dot lee at mail dot org"),
    ("аnn＠mail.org", "email", "аnn＠mail.org"),
    ("host 10.0.0.1.", "ip", "10.0.0.1"),
    ("card 4111 1111-1111 1111 ok", "card", "4111 1111-1111 1111"),
    ("call +1 (555) 010-9999 today", "phone", "+1 (555) 010-9999"),
    ("call plus one five five five zero one zero nine nine", "phone", "plus one five five five zero one zero nine nine"),
])
def test_identifiers_keep_their_place(spark, text, kind, found):
    spans = pii.find_identifiers(table(spark, [text])).first().spans
    assert [(s.kind, text[s.start:s.end]) for s in spans] == [(kind, found)]


def test_plain_identifiers_equal_their_patterns(rng):
    parts = ["a", "b@", "@", ".", "1", "23", "-", "+", "4", " ", "_", "(", ")", "99.", "@x.y", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 40)))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        phones = [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(re.findall("[0-9]", m.group())) <= 15]
        found = pii.plain(text)
        assert [(s.start, s.end) for s in found if s.kind == 0] == emails
        assert [(s.start, s.end) for s in found if s.kind == 3] == phones


def test_masking_and_odd_texts(spark):
    found = pii.find_identifiers(table(spark, [*ODD, "a@b.org and 10.0.0.1"]), keep_text=True)
    out = {r.doc_id: r.m for r in found.select("doc_id", pii.masked(found.text, found.spans).alias("m")).collect()}
    assert out == {0: None, 1: "", 2: " \n\t ", 3: "x", 4: "<email> and <ip>"}


def test_language_on_unseen_text(spark, rng):
    letters = {"ka": "aeiou" + "ktp" * 2, "mo": "äöü" + "mnl" * 2}
    def text(k, n):
        return " ".join("".join(rng.choice(letters[k]) for _ in range(5)) for _ in range(n))
    learned = spark.createDataFrame([(k, text(k, 200)) for k in letters for _ in range(5)] + [(None, "x"), ("ka", None)], "lang string, text string")
    model = language.fit(learned)
    asked = [text("ka", 50), text("mo", 50), text("mo", 5000), None, "", "12 !!"]
    found = [r[1] for r in rows_of(language.identify(table(spark, asked), model))]
    assert found == ["ka", "mo", "mo", "und", "und", "und"]
    nothing = language.fit(learned.where("false"))
    assert {r[1] for r in rows_of(language.identify(table(spark, asked), nothing))} == {"und"}


@pytest.mark.parametrize("block_bytes", [16 << 20, 60])
def test_benchmark_passages_equal_a_scan(spark, words, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    items = [("b", words(25)), ("a", words(12)), ("short", "Zebra crossing"), ("same", None), ("empty", " . "), ("b", words(11)), (None, words(10))]
    passage = items[0][1]
    texts = [*ODD, words(50), f"{words(30)} {passage.upper()}! {words(4)}", " ".join(passage.split()[3:14]), "a zebra, crossing",
             " ".join(passage.split()[:9]), f"{passage} {passage} {items[1][1]}", words(4000) + " " + items[6][1]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def split(t):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", (t or "").lower())

    expected = []
    for i, t in enumerate(texts):
        document, hit, named = split(t), set(), set()
        for name, item in items:
            item = split(item)
            for a in range(max(1, len(item) - 9) if item else 0):
                window = item[a:a + 10]
                for b in range(len(document) - len(window) + 1):
                    if document[b:b + len(window)] == window:
                        hit.update(range(b, b + len(window)))
                        named.update([name] if name else [])
        expected.append((i, len(document), len(hit), sorted(named)))
    found = contamination.find_passages(table(spark, texts), benchmark).select("doc_id", "n_words", "n_hit", "items")
    assert rows_of(found) == sorted(expected, key=str)
    assert contamination.find_passages(table(spark, texts), benchmark.where("false")).where("n_hit > 0").count() == 0


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, ok</div>
%s<div class="comments"><p>I agree, with all, of this, fully</p></div><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("body", [
    "<article><h1>Head &amp; line</h1><p><b>One,\n two <br>three<p>Four <span class=ad>BUY</span> five<form><input>mail</form></article>",
    "<div id=content><h2>Head &amp; line</h2><p>One, two three</p><p>Four five</p></div><aside><p>Side, text, here</p></aside>",
])
def test_main_text(body):
    assert extraction.main_text(PAGE % body) == "Head & line\n\nOne, two three\n\nFour five"


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, None, "<p"), (3, None, "<p>a" + "<div>" * 3000), (4, "u", "<nav>menu</nav>")],
                                  "page_id int, url string, html string")
    assert rows_of(extraction.extract_text(pages)) == [
        (1, "u", "", 0), (2, "u", "", 0), (3, None, "", 0), (3, None, "a", 1), (4, "u", "", 0)]


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.com", "/", "allow"),
                                   ("b.com", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://A.org/x/1?q": ("a.org", "/x/1", "a.org/x/", "block"), "https://w.a.org/x/yz#t": ("w.a.org", "/x/yz", "a.org/x/y", "allow"),
             "http://ba.org": ("ba.org", "", None, "allow"), "http://ba.org/": ("ba.org", "/", "org/", "allow"),
             "http://b.com/": ("b.com", "/", "b.com/", "block"), "b.com/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(1, u, "h") for u in cases] * 2, "page_id int, url string, host string")
    assert rows_of(urls.judge(pages, rules)) == sorted([(1, *v) for v in cases.values()] * 2, key=str)
    assert {r.verdict for r in urls.judge(pages, rules.where("false")).collect()} == {"allow"}


def test_topics_in_names_are_no_page_parts():
    page = """<article><p>First part.</p><div id="social-history"><p>About the past.</p></div><div class="share-buttons">Send</div>
        <div class="related-reading"><a href="x">More of this</a></div><section class="user-comments"><p>Nice!</p></section></article>"""
    assert extraction.main_text(page) == "First part.\n\nAbout the past."


def test_address_with_a_spelled_sign_only():
    # Made-up addresses.
    found = {t: [t[s.start:s.end] for s in pii.disguised(t, [])] for t in (
        "write to jane.doe at mail.example now", "joe_1 at mail.example", "look at mail.example", "part 2 at mail.example")}
    assert list(found.values()) == [["jane.doe at mail.example"], ["joe_1 at mail.example"], [], []]


@pytest.mark.parametrize("work, unit", [
    (lambda t: pii.disguised(t, []), "a dot "), (lambda t: pii.disguised(t, []), "1one two three "),
    (extraction.main_text, "<div>"), (extraction.main_text, "<div>some text"), (extraction.main_text, "<h2>a"),
    (extraction.main_text, "<span></div>")])
def test_time_grows_in_step_with_hostile_texts(work, unit):
    def seconds(n):
        start = time.process_time()
        work(unit * n)
        return time.process_time() - start

    assert min(seconds(32_000) for _ in range(2)) < 0.1 + 7 * min(seconds(8_000) for _ in range(3))  # 16 if it were quadratic
