"""Models of texts, tokens and pages. All texts and pages here are made up for the tests."""

import math
import os
import random
import time
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from telcolake.llm import byte_pairs, languages, ngram_model, page_text, quality, sharding
from tokenizers import Tokenizer

ODD = [None, "", " ", "\n", "é", "123 !!", "Word", "word " * 20_000, "日本語 です 😀", "<|endoftext|> a<|endoftext|>", "a\x00b \x85 x"]


def documents(spark, texts, **more):
    """Documents with columns that the models' own columns could clash with."""
    rows = [(i, t, "x", 0, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int" + "".join(f", {k} string" for k in more))


@pytest.fixture(scope="module")
def pairs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return byte_pairs.BytePairs(file.read())


def test_encoding_equals_the_tokenizers_library(spark, pairs):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("aeinrst  \n\t'.ABC019é😀ß¶", k=200)) for _ in range(300)] + ["=-" * 900, "abcabc" * 300]
    known = Tokenizer.from_str(pairs.vocabulary)
    for r in byte_pairs.encode_documents(documents(spark, texts), pairs).collect():
        want = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == known.decode(want, skip_special_tokens=False) == (texts[r.doc_id] or "")


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ba", "do", "li", "the"], "bb": ["ksh", "ütz", "gro", "ein"], "cc": ["да", "нет", "мир"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    names = [lang for lang in parts for _ in range(30)]
    model = languages.learn_languages(documents(spark, [text(n, 40) for n in names], lang=names))
    tests = [text("aa", 30), text("bb", 3), text("cc", 5), text("aa", 20) + " " + text("bb", 60), *ODD]
    got = [(r.lang_pred, r.score) for r in languages.label_languages(documents(spark, tests), model).orderBy("doc_id").collect()]
    assert [lang for lang, _ in got[:4]] == ["aa", "bb", "cc", "bb"]
    assert got[0][1] == 1 and 0.6 < got[3][1] < 0.9
    assert [lang == "und" for lang, _ in got[4:10]] == [True, True, True, True, False, True]
    nothing = languages.learn_languages(documents(spark, [], lang=[]))
    assert {r.lang_pred for r in languages.label_languages(documents(spark, tests), nothing).collect()} == {"und"}


def test_languages_are_added_without_moving_texts(spark, capsys):
    model = languages.learn_languages(documents(spark, ["ba do li", "ksh gro"], lang=["aa", "bb"]))
    docs = documents(spark, [*ODD, "li ba ba", "gro ksh"], lang=["zz"] * (len(ODD) + 2)).repartition(2).localCheckpoint()
    known = languages.with_languages(docs, model, "found")
    want = {r.doc_id: r.lang_pred for r in languages.label_languages(docs, model).collect()}
    assert {r.doc_id: r.found for r in known.collect()} == want
    assert sorted(map(repr, known.drop("found").collect())) == sorted(map(repr, docs.collect()))
    corpus_pipeline.keep_languages(spark, docs, "").explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan and "Join" not in plan


def test_spans_of_mixed_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["ba", "do", "li", "the"], "bb": ["ksh", "ütz", "gro", "ein"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    names = [lang for lang in parts for _ in range(30)]
    model = languages.learn_languages(documents(spark, [text(n, 40) for n in names], lang=names))
    first, second, third = text("bb", 30), text("aa", 50), text("bb", 20)
    tests = [f"  {first}, {second}. {third}!", *ODD, second]
    got = [r.spans for r in languages.label_languages(documents(spark, tests), model).orderBy("doc_id").collect()]
    assert [(tests[0][s.begin : s.end], s.lang) for s in got[0]] == [(first, "bb"), (second, "aa"), (third, "bb")]
    assert got[1:5] == [[]] * 4 and [(s.begin, s.end, s.lang) for s in got[-1]] == [(0, len(second), "aa")]


def test_best_path_is_the_best_of_all():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 5, 1])
    scores = rng.normal(0, 9, (9, 2)).astype(np.float32)
    labels = languages.best_path(scores, counts)
    value = lambda path, own: own[range(len(path)), path].sum() - languages.SWITCH * np.count_nonzero(np.diff(path))
    for a, n in zip((0, 3, 3, 8), counts, strict=True):
        if n:
            every = [value([i >> j & 1 for j in range(n)], scores[a : a + n]) for i in range(2**n)]
            assert value(labels[a : a + n].astype(int), scores[a : a + n]) == pytest.approx(max(every), abs=1e-4)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(50)) + "."
    bad = lambda: " ".join(word() + rng.choice(["$$$", "###"]) for _ in range(50))
    texts = [good() if i % 3 else bad() for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), "x") for i in range(400)] + [(900, None, "x")], "doc_id long, quality int, text string")
    weights = quality.learn_quality(documents(spark, texts), labels)
    tests = [good() for _ in range(20)] + [bad() for _ in range(20)] + ODD
    scores = [r.score for r in quality.score_quality(documents(spark, tests), weights).orderBy("doc_id").collect()]
    assert min(scores[:20]) > 0.7 > max(scores[20:40])
    assert all(0 <= s <= 1 for s in scores) and scores[40] == scores[41] == scores[42]
    assert set(quality.learn_quality(documents(spark, texts), labels.limit(0))) == {0}


def test_ngram_scores_equal_counts(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "of", "A", "cat", "dog", "ran", "é"], k=rng.randint(0, 30))) for _ in range(60)] + ODD
    model = ngram_model.learn_ngrams(documents(spark, texts))
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    n = [Counter(tuple(t[i : i + k]) for t in tokens for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    total = sum(n[0].values())
    histories, kinds = [Counter(), Counter()], [Counter(), Counter()]
    for k in (1, 2):
        for gram, count in n[k].items():
            histories[k - 1][gram[:-1]] += count
            kinds[k - 1][gram[:-1]] += 1

    def share(gram):
        if len(gram) == 1:
            return (n[0][gram] + 1) / (total + len(n[0]) + 1)
        k = len(gram) - 2
        lower = share(gram[1:])
        if not histories[k][gram[:-1]]:
            return lower
        all_ = histories[k][gram[:-1]] + kinds[k][gram[:-1]]
        return n[k + 1][gram] / all_ + kinds[k][gram[:-1]] / all_ * lower

    tests = [*texts, "the unseen cat"]
    for r in ngram_model.score_texts(documents(spark, tests), model).collect():
        own = [*(tests[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(own), sum(n[0][(t,)] > 0 for t in own))
        assert r.base_score == pytest.approx(sum(math.log10(share((t,))) for t in own))
        want = sum(math.log10(share(tuple(own[max(0, i - 2) : i + 1]))) for i in range(len(own)))
        assert r.score == pytest.approx(want, abs=0.02 * len(own) + 0.01)  # shares are rounded
    empty = ngram_model.learn_ngrams(documents(spark, []))
    assert ngram_model.score_texts(documents(spark, ["a b"]), empty).first().score == 0


def test_monotone_sequences():
    rng = np.random.default_rng(1)
    for values in (np.sort(rng.integers(0, 10**9, 5000)), np.zeros(70, np.int64), np.repeat([3, 900], 200), np.array([5])):
        coded = ngram_model.Monotone(ngram_model.Monotone.arrays(values, "x"), "x")
        assert (coded.get(np.arange(len(values))) == values).all()


def test_page_text(spark):
    text = ["Title & more", "First paragraph, with a link.", "A point in a list of things", "The last words, here."]
    page = (
        "<html><head><title>No</title><script>var a='</p>';</script></head><body><header><h2>My site</h2></header>"
        "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav><div class=cookie-notice>We use cookies</div>"
        "<article><h1>Title &amp; more</h1><!-- no --><p>First\n  paragraph,<br>with a <a href='/c'>link</a>.<p>"
        "<ul><li>A point in a list of things</li></ul><p>The last words, here.</p></article>"
        "<section class='comments'><p>I liked it a lot.</p></section><footer>&copy; example</footer></body></html>"
    )
    pages = [page, None, "", "<nav><a>Home</a></nav>", page.replace("article", "main"), "<p" * 5000, "a < b"]
    rows = [(i, "u", h, "x") for i, h in enumerate(pages)]
    made = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [r.text for r in page_text.extract_text(made, page_text.learn_blocks(made)).orderBy("page_id").collect()]
    assert got[0] == got[4] == "\n".join(text)
    assert got[1:4] == ["", "", ""]


@pytest.mark.parametrize("page", [
    "<p" * 500_000, "<div class='a b'>x" * 60_000, "<a '>'" * 150_000, "<div>" * 50_000 + "</p>x" * 50_000, '<a b="' * 150_000,
], ids=["cut tags", "nested elements", "odd quotes", "stray ends", "open quotes"])
def test_broken_pages_take_linear_time(page):
    start = time.process_time()
    page_text.page_blocks(page)
    assert time.process_time() - start < 20  # with the square of the length it would be many minutes


def test_formulas_and_drawings_within_text():
    page = ("<p>a <svg/> b <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> c</p>"
            "<p>d <svg width=1><text>no</text></svg>e</p><svg-note>f</svg-note> &lt; g <p cla")
    assert [b.text for b in page_text.page_blocks(page)] == ["a b x=2 c", "d e", "f", "< g"]


def test_slopes_of_the_network():
    rng = np.random.default_rng(3)
    model = page_text.BlockLabeller.new(1)
    vectors, sizes, labels = rng.normal(0, 1, (9, page_text.INPUTS)), np.array([4, 2, 3]), rng.integers(0, 2, 9)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    loss = lambda: -np.log(np.where(labels, g := model.forward(vectors, sizes)[0], 1 - g)).mean()
    slopes = model.gradients(vectors, sizes, labels)
    for name, weight in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        weight[at] += 1e-3
        up = loss()
        weight[at] -= 2e-3
        assert slopes[name][at] == pytest.approx((up - loss()) / 2e-3, abs=1e-4)
        weight[at] += 1e-3


def test_shards_are_even_and_complete(spark):
    rng = random.Random(8)
    texts = ["w" * int(rng.lognormvariate(6, 1)) for _ in range(3000)] + [None, "", "é"]
    source = ["hot" if rng.random() < 0.4 else rng.choice(["a", "b", None]) for _ in texts]
    docs = documents(spark, texts, source=source, lang=[None] * len(texts))
    rows = sharding.shard_documents(docs, 7).collect()
    assert {(r.doc_id, r["size"]) for r in rows} == {(i, len((t or "").encode()) + 16) for i, t in enumerate(texts)}
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) < 0.02 * max(sizes.values())
    for shard in sizes:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.shard for r in sharding.shard_documents(docs.limit(3), 7).collect()} <= set(range(7))
    assert sharding.shard_documents(docs.limit(0), 7).count() == 0
