"""Token files and filter audits. All texts here are made up for the tests."""

import os
import zlib
from functools import cache
from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from telcolake.llm import filter_audit, token_files
from telcolake.llm.wavelet import WaveletMatrix
from tokenizers import Tokenizer

ODD = [None, "", " \n", "word " * 20_000, "日本語 です 😀", "a<|endoftext|> b", "same text", "same text", "a\x00b \x85 x"]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=700), st.integers(1, 12), st.integers(0, 700))
def test_wavelet_matrix_equals_the_sequence(values, spread, cut):
    values = np.array(values, np.int64) // spread
    matrix = WaveletMatrix(WaveletMatrix.arrays(values))
    assert matrix.all().tolist() == values.tolist() == matrix.get(np.arange(len(values))).tolist()
    for value in {*values[:4].tolist(), 99}:
        assert matrix.places(value).tolist() == np.flatnonzero(values == value).tolist()
        if len(values):
            cut = cut % len(values)
            assert matrix.count(value, cut, len(values)) == (values[cut:] == value).sum()


def test_tokens_read_back_in_order_of_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    texts = ODD + [f"text number {i} of 'many'" for i in range(60)]
    rows = [(1000 - 3 * i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "nameless", "x", 0), (7, "b", "x", 0), (7, "a", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, ids int").repartition(5)
    files = token_files.write_tokens(docs, token_files.LibraryPairs(vocabulary), 2, str(tmp_path / "shards"))
    assert files.count() > 3
    got = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_tokens(files).collect()}
    library, want, start = Tokenizer.from_str(vocabulary), {}, 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc_id, start] = ids
        start += len(ids)
    assert got == want
    row = files.orderBy("start").first()
    shard = token_files.TokenFile(row.file)
    assert row.start == 0 and shard.nameless == 1 and shard.document(0).tolist() == want[None, 0]
    assert shard.places(2).tolist() == (shard.ends - 1).tolist()
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), token_files.LibraryPairs(vocabulary), 2)).count() == 0


def test_library_gets_each_piece_once(monkeypatch):
    pairs = token_files.LibraryPairs(_pairs().vocabulary)
    asked, ask = [], pairs._library_ids
    monkeypatch.setattr(pairs, "_library_ids", lambda text: asked.append(text) or ask(text))
    pairs.encode_all([b"one two, two. two", b"one two; two"] * 50)
    assert b"".join(asked).count(b"two") == 1
    asked.clear()
    pairs.encode_all([b"one two two."])
    assert not b"".join(asked)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(
    [" ", "  ", "\n", "\x1c", "\x85", "\xa0", "\u3000", "\u2009", "\u200b", "a", "the", "é", "日本", "'s", "'", ".", "”", "12", "<|endoftext|>", "<|"]
), max_size=12).map("".join), max_size=8))
def test_pieces_join_to_the_ids_of_whole_texts(texts):
    pairs = _pairs()
    whole = [pairs._library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in pairs.encode_all([text.encode() for text in texts])] == whole


@cache
def _pairs():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_files.LibraryPairs(file.read())


def _applied_one_by_one(rows, good, toxic):
    """Figures of every order, by applying the filters to every document."""
    def failed(i):
        text = rows[i][1] or ""
        words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        found = {"A"} if len(words) < 50 else set()
        found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        found |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
        found |= {"D"} if set(text) & set("#$%&*|") else set()
        return found | ({"E"} if any(r[0] < rows[i][0] and (r[1] or "") == text for r in rows) else set())

    fails = [failed(i) for i in range(len(rows))]
    out, shapley = {}, {}
    for part in {r[2] for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            left = [i for i, r in enumerate(rows) if r[2] == part]
            every = list(left)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if i not in gone]
                failing = [i for i in every if name in fails[i]]
                labelled = [sum(rows[i][0] in ids for i in gone) for ids in (good, toxic)]
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(fails[i] == {name} for i in every), *labelled]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {(part, order, step, *v, shapley[part, order[step - 1]]) for (part, order, step), v in out.items()}


def test_filter_audit_equals_applying_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [*ODD, long, long, long + " $", long.upper(), long + " x" * 50, "A b", long + " $", "w " * 60 + "#", "a\x0bb\x1cc"]
    rows = [(i, t, "abc"[i % 3]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part string, good int, digest string").repartition(4)
    labels = spark.createDataFrame(
        [(i, int(i % 2 == 0), int(i % 5 == 0), 9) for i in range(12)] + [(13, None, None, 9), (0, 0, None, 9), (500, 1, 1, 9)],
        "doc_id long, quality int, toxic int, part int",
    )
    got = filter_audit.audit_filters(docs, labels)
    want = _applied_one_by_one(rows, {i for i in range(12) if i % 2 == 0}, {i for i in range(12) if i % 5 == 0})
    assert {tuple(r) for r in got.collect()} == want and len(want) == 3 * 120 * 5
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_checksum_of_ids_is_of_little_endian_integers(spark):
    row = spark.sql("select crc32(unhex('0200000001010000')) as x").first()
    assert row.x == zlib.crc32(np.array([2, 257], "<u4").tobytes())

