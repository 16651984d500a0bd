"""Token counts, periodic runs and hard negatives against plain loops, on rows made up for these tests."""

from __future__ import annotations

import os
import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taxilake.llm import token_counts
from taxilake.llm.hard_negatives import hard_negatives, packed_scores
from taxilake.llm.periodic_runs import periodic_runs, run_report, runs_of

TEXTS = [
    None, "", " ", "one", "it's  we'll\n\n\tDON'T  stop ", "x<|endoftext|> y  <|endoftext|>", "naïve café 12½ ५६ 中文字 🙂🙂", "\x1c \x1d a\x85b  c",
    "꟝\U0002fffe new and unassigned letters", "antidisestablishmentarianism " * 400, "=" * 3000, "qwzx" * 500, "one", "one",
]
KIND = "doc_id long, text string, n long, row string, runs string, rest string"


def _texts(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, None, "x", "x", "x") for i, t in zip(ids or range(len(texts)), texts)], KIND).repartition(3)


@pytest.mark.parametrize("common_bytes", [0, 200, 4 << 20])
def test_token_counts_are_those_of_the_tokenizer(spark, common_bytes):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_counts.count_tokens(_texts(spark, TEXTS), common_bytes=common_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {
        i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


def test_token_counts_keep_a_row_for_each_row(spark):
    rows = _texts(spark, ["a b", "a b", None, None], [1, 1, None, None])
    assert sorted((r.doc_id or 0, r.n_tokens) for r in token_counts.count_tokens(rows).collect()) == [(0, 0), (0, 0), (1, 2), (1, 2)]
    assert token_counts.count_tokens(rows.where("false")).count() == 0


def test_common_pre_tokens_fit_their_bound(spark):
    pieces = spark.createDataFrame([(f"w{i:03d}", 1 + i % 50, 2) for i in range(500)], "pre_token string, uses long, pieces long")
    common = token_counts.common_pre_tokens(pieces, 2000)
    assert 0 < len(common) <= 100 and all(int(w[1:]) % 50 >= 40 for w in common)


def _plain_runs(words):
    """Every run by comparing the words of each distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + period
                stretch = words[start:start + length]
                if length >= max(6, 4 * period) and all(stretch[q:] != stretch[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_comparison_of_all_distances():
    pick = random.Random(3)
    for _ in range(400):
        texts = []
        for _ in range(pick.randrange(1, 5)):
            words, kinds, size = [], pick.choice([1, 2, 3, 6]), pick.randrange(80)
            while len(words) < size:
                words += [b"w%d" % pick.randrange(kinds) for _ in range(pick.randrange(1, 7))] * pick.choice([1, 1, 3, 4, 6])
            texts.append(words)
        assert runs_of(texts) == [_plain_runs(words) for words in texts]


def test_long_repetitions_end_in_time():
    assert runs_of([[b"a"] * 200_000, [b"a", b"b", b"c"] * 50_000]) == [[(0, 200_000, 1)], [(0, 150_000, 3)]]


def test_runs_collapse_to_their_first_period(spark):
    texts = ["x " + "a b " * 5 + "y", "a " * 5, "\n" + "a\t" * 6, None, "", "A a A a A a a A"]
    found = {r.doc_id: (([tuple(x) for x in r.runs]), r.collapsed) for r in periodic_runs(_texts(spark, texts)).collect()}
    assert found == {0: ([(1, 10, 2)], "x a b y"), 1: ([], "a a a a a"), 2: ([(0, 6, 1)], "a"), 3: ([], ""), 4: ([], ""), 5: ([], "A a A a A a a A")}
    report = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(_texts(spark, texts)).collect()}
    assert report[0] == (1, 1, 10, 2, 5000) and report[3] == (0, None, None, None, None)
    ties = run_report(_texts(spark, ["b " + "a " * 7 + "c " * 7])).first()
    assert (ties.n_runs, ties.start, ties.length, ties.period) == (2, 1, 7, 1)


@pytest.mark.parametrize("size,most", [(1, 1), (64, 160), (64, 40_000), (3, 1 << 23)])
def test_packed_scores_are_exact(size, most):
    pick = np.random.default_rng(size)
    a, b = (pick.integers(-most, most + 1, (n, size)) for n in (7, 23))
    assert (packed_scores(a.astype(float), b.astype(float)) == a @ b.T).all()


VECTORS = "vec_id long, embedding array<float>, label int, id string, vector string, anchor string"


def _vectors(n):
    pick = np.random.default_rng(5)
    rows = [(i, [float(x) for x in pick.normal(0.1, 0.2, 6)], int(pick.integers(3))) for i in range(n)]
    odd = [(n, None, 1), (n + 1, [0.1, None] * 3, 1), (n + 2, [float("nan")] * 6, 1), (n + 3, [float("inf")] * 6, 2), (n + 4, [0.3] * 6, None),
           (None, [0.3] * 6, 1), (n + 5, rows[3][1], 1), (n + 6, rows[3][1], 2), (n + 7, [0.5, 0.5], 0), (n + 8, [], 0)]
    return rows + odd


@pytest.mark.parametrize("anchor_bytes", [200, 1 << 20])
def test_hard_negatives_match_a_full_ranking(spark, anchor_bytes):
    rows = _vectors(300)
    whole = [(i, np.pad(np.floor(256 * np.array(v, "f4").astype(float)), (0, 6 - len(v))).astype(int), label) for i, v, label in rows
             if v is not None and label is not None and None not in v and np.isfinite(v).all()]
    expected = set()
    for anchor, vector, label in whole:
        if anchor is None or anchor % 50:
            continue
        ranked = sorted(((int(vector @ v), i, l) for i, v, l in whole), key=lambda r: (-r[0], r[1] is None, r[1]))
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [r for r in ranked if r[2] != label and 30 * score <= 100 * r[0] <= 90 * score][:10]
            expected |= {(anchor, positive, k, i, score, s) for k, (s, i, _) in enumerate(near, 1)}
    vectors = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], VECTORS).repartition(4)
    found = hard_negatives(vectors, F.col("vec_id") % 50 == 0, anchor_bytes=anchor_bytes).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_hard_negatives_without_anchors(spark):
    vectors = spark.createDataFrame([(*r, "x", "x", "x") for r in _vectors(5)], VECTORS)
    assert hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives(vectors.where("false"), F.lit(True)).count() == 0


def test_latin_pre_tokens_are_cut_and_counted_without_the_whole_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        cutter = token_counts.PreTokens(f.read())
    whole, cutter.tokenizer = cutter.tokenizer, SimpleNamespace(model=cutter.tokenizer.model)
    cut = cutter.cut(" née's!12")
    assert cut == [" née", "'s", "!", "12"]
    assert cutter.sizes(cut) == [len(whole.encode(p, add_special_tokens=False).ids) for p in cut]
