"""Benchmark passages in documents. All texts here are made up for the tests."""

import random
import re

from telcolake.llm import decontamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def test_hits_equal_brute_force(spark):
    rng = random.Random(9)
    some = lambda n: " ".join(rng.choices(["ab", "Cd", "é1", "x", "yz."], k=n))
    items = [(i, some(n), "x") for i, n in enumerate([3, 9, 10, 14, 30, 30])] + [(6, None, "x"), (7, "!!", "x"), (None, "one two", "x"), (10, "ab ab ab", "x"), (10, "zz", "x")]
    texts = [None, "", "...", "ZZ", "one, TWO"] + [some(rng.randint(1, 60)) for _ in range(60)]
    texts += [f"Before: {items[4][1].replace(' ', '--')} after", some(9) + " " + items[5][1][9:60]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, hit_words string, hash int")
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    grams = []
    for item, text, _ in items:
        own = words(text)
        grams += [(item, own[i : i + 10]) for i in range(max(1, len(own) - 9))] if own else []
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, benchmark).collect()}
    cut = {r.doc_id: r for r in decontamination.cut_contaminated(docs, benchmark).collect()}
    clean = {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, gram in grams:
            for at in range(len(own) - len(gram) + 1):
                if own[at : at + len(gram)] == gram:
                    hit |= set(range(at + 1, at + len(gram) + 1))
                    found |= {str(item)} - {"None"}
        assert (got[i].n_words, set(got[i].hit_words), got[i]["items"]) == (len(own), hit, sorted(found))
        assert words(cut[i].text) == [w for at, w in enumerate(own, 1) if at not in hit]
        assert (i in clean) == (not hit) and cut[i].hit_words == "x"
    assert cut[len(texts) - 2].text == "Before: after"


def test_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(docs, none).first() == (1, 2, [], [])
    assert decontamination.benchmark_hits(docs.limit(0), none).count() == 0
