"""Periodic runs against a count over every period. Word sequences are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st
from telcolake.llm.periodic_runs import find_periodic_runs, lyndon_groups, periodic_runs


def test_lyndon_words_equal_a_plain_search():
    for number in range(3**7):
        values = [number // 3**i % 3 for i in range(7)]
        for i, length in enumerate(lyndon_groups(values)[1]):
            rest = values[i:]
            smaller = [n for n in range(1, len(rest) + 1) if all(rest[:n] < rest[k:n] for k in range(1, n))]
            assert length == max(smaller)


def _runs_by_period(values):
    found, n = {}, len(values)
    for p in range(1, n):
        same = [i + p < n and values[i] == values[i + p] for i in range(n)]
        for start in (i for i in range(n) if same[i] and (i == 0 or not same[i - 1])):
            end = same.index(False, start) + p
            if end - start >= max(6, 4 * p):
                found.setdefault((start, end - start), p)
    return sorted((start, length, p) for (start, length), p in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 30)), max_size=6))
def test_runs_equal_a_count_over_every_period(parts):
    values = [v for root, n in parts for v in (root * n)[:n]]
    assert periodic_runs(values) == _runs_by_period(values)


def test_runs_and_collapsed_texts(spark):
    texts = {
        1: None, 2: "", 3: " \n ", 4: "to be or not", 5: "Ha ha\n" + "ha " * 8 + "end", 6: "x y " * 5 + "x z z z z z z",
        7: "lost " * 3 + "found " * 6, 8: "a b\tc " * 30_000,
    }
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed, r.n_words) for r in find_periodic_runs(docs).collect()}
    assert got == {
        1: ([], "", 0), 2: ([], "", 0), 3: ([], "", 0), 4: ([], "to be or not", 4),
        5: ([(1, 9, 1)], "Ha ha end", 11), 6: ([(0, 11, 2), (11, 6, 1)], "x y z", 17),
        7: ([(3, 6, 1)], "lost lost lost found", 9), 8: ([(0, 90_000, 3)], "a b c", 90_000),
    }
    assert find_periodic_runs(docs.limit(0)).count() == 0
