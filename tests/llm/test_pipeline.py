"""Each stage from raw documents to the mix, with odd rows and columns named like the stages' own."""

import random

import pytest

import corpus_pipeline as pipeline

EXTRA = ["copies", "extra", "rows", "dropped", "row", "key", "id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in EXTRA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A benchmark of one passage, of which one row repeats and one is null."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("a", PASSAGE), ("a", PASSAGE), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ba", "re", "mi", "to", "lu", "ne")) for _ in range(rng.randint(1, 4))) for _ in range(n))


PASSAGE = prose("passage", 14)


def docs(spark, texts):
    """Documents from ``(doc_id, text, source)``."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), *range(len(EXTRA))) for i, t, s in texts], SCHEMA)


def kept(frame):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in frame.collect())


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_keep_columns_and_take_empty_tables(spark, folder, name, stage):
    some = docs(spark, [(1, prose(1), "x"), (2, None, None), (None, prose(2), "y"), (3, "", "x")])
    for table in (some, some.where("false")):
        result = stage(spark, table, folder)
        own = [c for c in table.columns if c != "copies"] + ["copies"] if name == "mixing" else table.columns
        assert result.columns == own
        assert result.count() <= table.count()


def test_texts_without_letters_go(spark, folder):
    rows = [(i, prose(i), "x") for i in range(40)]
    odd = [(50, None, "x"), (51, "", "x"), (52, "12 34 --", "x")]
    assert kept(pipeline.known_language(spark, docs(spark, rows + odd + rows[:1]), folder)) == kept(docs(spark, rows + rows[:1]))


def test_one_of_each_group_stays(spark, folder):
    base = prose(1, 100)
    alone = [(5, prose(5), "x"), (6, None, "x"), (7, "", "x"), (None, prose(8), "x")]
    group = [(4, base, "x"), (2, base + " end", "x"), (9, base, "y")]
    result = pipeline.one_of_each(spark, docs(spark, alone + group + alone[:1]), folder)
    assert kept(result) == kept(docs(spark, alone + group[1:2]))


def test_benchmark_passages_are_cut_out(spark, folder):
    rows = [(1, f"{prose(1)} {PASSAGE} {prose(2)}", "x"), (2, PASSAGE, "x"), (3, prose(3), "x"), (4, None, "x")]
    result = {r.doc_id: r for r in pipeline.without_benchmark(spark, docs(spark, rows), folder).collect()}
    assert set(result) == {1, 3, 4} and PASSAGE not in result[1].text
    assert result[1].text.split() == (prose(1) + " " + prose(2)).split() and result[1].n_chars == len(result[1].text)
    assert result[3].text == prose(3) and result[4].text is None


def test_personal_data_is_masked(spark, folder):
    # Made-up addresses.
    rows = [(1, "ask jo@mail.example or jo (at) mail dot example", "x"), (2, "plain", "x"), (3, None, "x")] * 2
    result = pipeline.without_personal_data(spark, docs(spark, rows), folder).collect()
    assert sorted(str(r.text) for r in result) == sorted(["ask <email> or <email>", "plain", "None"] * 2)


def test_the_mix_takes_what_was_planned(spark, folder):
    rows = [(i, prose(i, 5 + i % 9), "ab"[i % 2]) for i in range(200)] + [(7, "same three words", "b")] * 5
    table = docs(spark, rows)
    result = pipeline.mixed(spark, table, folder).collect()
    words = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "ab"}
    for source, part in (("a", 1 / 3), ("b", 2 / 3)):
        taken = sum(r.copies * len(r.text.split()) for r in result if r.source == source)
        assert abs(taken - part * sum(words.values())) <= 14
    assert all(r.copies > 0 for r in result)
