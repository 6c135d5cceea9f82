"""Text counts against plain Python, and learned rules on documents they have not seen."""

import re

from tenantline.llm import quality

WORD = r"[^\x20\x09-\x0D]+"
NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark, rng, words):
    line = words(7)
    texts = [None, "", " \n\t ", "x", "a b c d e", "a b c d e f", "a b c d e a b c d e", "a " * 40, f"{line}\n{line} \n\n{line}\n{words(5)}",
             "é 漢字 x | <b> & 100%", f"{words(30)} {line} {words(3)} {line}", words(3000)]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(4, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = quality.text_counts(docs).collect()
    assert {r.id: tuple(r[n] for n in NAMES) for r in found} == {i: plain_counts(t) for i, t in enumerate(texts)}


def labelled(rng, words, ids):
    """Poor texts here are full of symbols, or of capitals without any; both are made up for the test."""
    for i in ids:
        text, kind = words(rng.randint(20, 90)), rng.choice(["good", "good", "symbols", "capitals"])
        if kind == "symbols":
            text = text.replace(" ", " ## ")
        yield i, text.upper() if kind == "capitals" else text, int(kind == "good")


def test_rules_tell_unseen_documents_apart(spark, rng, words):
    rows = list(labelled(rng, words, range(900)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    # Labels of the first 600 ids only, a few of them wrong, missing, repeated or without a document.
    known = [(i, q if i % 50 else 1 - q) for i, _, q in rows[:600]] + [(3, None), (None, 0), (5000, 0), (7, rows[7][2])]
    labels = spark.createDataFrame(known, "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()}
    unseen = [(kept[i], bool(q)) for i, _, q in rows[600:]]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    rules = quality.learn_rules(quality.text_counts(docs), labels)
    assert len(rules) == 2 and any(c.statistic == "capitals_per_100_chars" for rule in rules for c in rule)


def test_base_limits_hold_without_rules(spark, words):
    texts = [None, words(9), words(10), " ".join([words(5)] * 3), words(100)]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted((r.n_words, r.base_failed, r.kept) for r in quality.judge(docs, labels).collect()) == [
        (0, True, False), (9, True, False), (10, False, True), (15, True, False), (100, False, True)]
    assert quality.judge(docs.where("false"), labels).count() == 0
