"""Duplicate documents and passages. All texts here are made up for the tests."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from telcolake.llm import exact_duplicates, line_dedup, near_duplicates
from telcolake.llm.components import components
from telcolake.llm.storage import work_folder

SCHEMA = "doc_id long, text string, id string, band string, n int, digest string, repeated string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", 1, "x", "x") for i, t in texts], SCHEMA)


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts with near copies by chains of edits, and odd rows."""
    rng = random.Random(3)
    rows = [None, "", " \n\t ", "one two", "ONE two", "one  two\n", "one two three four five", "x " * 30_000, "É a", "é a", "É A"]
    for _ in range(25):
        text = words(rng, rng.choice([6, 30, 80, 300]))
        for _ in range(rng.choice([1, 2, 6])):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 40)):
                text[rng.randrange(len(text))] = "edit" + str(rng.random())
    rng.shuffle(rows)
    return list(enumerate(rows + rows[:9]))


def shingles(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    kept = near_duplicates.drop_near_duplicates(table(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_near_duplicates_of_a_few_words(spark):
    rng = random.Random(9)
    pairs = [words(rng, 8) for _ in range(3000)]
    texts = [(2 * i + k, " ".join(own[k:])) for i, own in enumerate(pairs) for k in (0, 1)]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i, _ in texts}


def test_sets_within_groups_take_four_bytes_a_shingle():
    texts = ["a b c d e f g", None, "a b", "x " * 40]
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3, 4], "text": pa.array(texts)})
    (sets,) = near_duplicates._short_shingles(iter([batch]))
    assert sets.column(1).type.value_type == pa.int32()
    assert [len(s) for s in sets.column(1).to_pylist()] == [len(shingles(t)) for t in texts]


def test_exact_duplicates_equal_brute_force(spark, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").encode().lower()].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    rows = exact_duplicates.exact_duplicate_groups(table(spark, texts).repartition(5)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == want


def test_no_rows(spark):
    none = table(spark, [])
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert exact_duplicates.exact_duplicate_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links, work_folder(spark)).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {3: 3, 5: 3}


def test_repeated_passages_go_and_first_copies_stay(spark):
    rng = random.Random(5)
    passage = [" ".join(words(rng, n)) for n in (9, 30, 25)]
    single = " ".join(words(rng, 60))
    short = " ".join(words(rng, 12))
    own = [" ".join(words(rng, 20)) for _ in range(12)]
    rows = {
        1: [own[0], *passage, own[1]],
        2: [own[2], *passage, own[3], short],
        3: [short, own[4], f"  {single} "],
        4: [single, own[5], single, ""],
        5: [own[6], *passage[1:], own[7], *passage],
        6: passage,
    }
    texts = [(i, "\n".join(lines)) for i, lines in rows.items()] + [(7, None), (8, ""), (9, "\n\n")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert got[1].text == texts[0][1] and got[3].text == texts[2][1]
    assert got[2].text == "\n".join([own[2], own[3], short])
    assert got[4].text == own[5] + "\n" and got[4].n_removed == 2
    assert got[5].text == "\n".join([own[6], own[7]])
    assert (got[6].text, got[6].n_lines, got[6].n_removed) == ("", 3, 3)
    assert [got[i].text for i in (7, 8, 9)] == [None, "", "\n\n"]
    assert got[2].repeated == "x"


def test_repeated_passages_within_lines_go(spark):
    rng = random.Random(11)
    passage = words(rng, 120)
    own = [words(rng, 30) for _ in range(5)]
    texts = [(1, " ".join(own[0] + passage + own[1])), (2, " ".join(own[2] + passage + own[3]) + "\n" + " ".join(own[4]))]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert got[1].text == texts[0][1] and (got[2].n_lines, got[2].n_removed) == (2, 1)
    first, last = got[2].text.split("\n")
    left = first.split()
    assert last.split() == own[4] and left[:30] == own[2] and left[-30:] == own[3]
    assert len(left) < 60 + 60


def test_every_repeat_of_fifty_words_goes(spark):
    """Made-up passages of just the least length, between words of their own."""
    rng = random.Random(12)
    passages = [words(rng, line_dedup.LEAST_WORDS) for _ in range(300)]
    around = lambda passage: " ".join([*words(rng, 20), *passage, *words(rng, 20)])
    texts = [(i, around(passages[i % 300])) for i in range(600)] + [(600, " ".join(["again"] * 400))]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert all(got[i].text == texts[i][1] for i in range(300))
    assert max(len(got[i].text.split()) for i in range(300, 600)) <= 40
    assert len(got[600].text.split()) < 100


def test_fingerprints_cover_every_window(spark):
    rng = random.Random(13)
    texts = [" ".join(rng.choices("ab\n", k=n)) for n in (0, 1, 49, 50, 51, 400)] + ["x " * 900]
    found = lambda values: [
        [f.pos for f in r[1] or []]
        for r in table(spark, enumerate(values)).select("doc_id", line_dedup.fingerprints(F.col("text"))).orderBy("doc_id").collect()
    ]
    places = found(texts)
    for i, value in enumerate(texts):
        own, n = places[i], len(value.replace("\n", " \n ").split(" "))
        for start in range(n - line_dedup.LEAST_WORDS + 1):
            assert any(start <= p <= start + line_dedup.LEAST_WORDS - line_dedup.GRAM for p in own)
        assert n >= line_dedup.LEAST_WORDS or not len(own)
        assert own == found([value])[0]
    assert len(places[-1]) < 120


def test_fingerprints_need_no_python(spark, capsys):
    table(spark, []).select(F.inline(line_dedup.fingerprints(F.col("text")))).explain()
    line_dedup.drop_repeated_lines(table(spark, [(1, "a b")])).explain()
    plans = capsys.readouterr().out
    assert "Generate" in plans and "Arrow" not in plans and "Python" not in plans
