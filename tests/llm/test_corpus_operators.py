"""Corpus operators against plain loops, on small texts that are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from taxilake.llm import (decontamination, language_model, licenses, near_duplicates, packing, personal_data, quality, repeated_text,
                          sharding, tokens, training_order)
from taxilake.llm.components import connected_components

KIND = "doc_id long, text string, lang string, source string, n_chars long, size string, length string, part string, block string"


def _words(seed: int, n: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"{'bcdfgklm'[w % 8]}{'aeiou'[w % 5]}{'nrst'[w % 4]}{w}x" for w in (pick.randrange(vocabulary) for _ in range(n)))


TEXTS = [
    (1, _words(1, 300)), (2, _words(1, 300)), (3, _words(1, 299) + " changed"), (4, ""), (5, None), (None, _words(2, 80)), (None, None),
    (6, "one two"), (6, "one two"), (7, "\n\n \t"), (8, "Ünïcode " * 60), (9, _words(3, 120) + "\n" + _words(4, 150)),
    (10, _words(5, 90) + "\n" + _words(4, 150)), (11, _words(6, 5000)),
]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None, "x", "x", "x", "x") for i, t in rows], KIND)


@pytest.fixture(scope="module")
def docs(spark):
    return _docs(spark, TEXTS).repartition(3).persist()


def _key(row):
    return [(x is not None, x) for x in row]


def test_near_duplicates_match_all_pairs(spark, docs):
    def bits(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {(i, t): bits(t) for i, t in TEXTS}
    groups = {p: {p} for p in prints.values()}
    for a in groups:
        for b in groups:
            if (a ^ b).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for x in groups[a]:
                    groups[x] = groups[a]
    first = {p: min((i for (i, _), q in prints.items() if q in groups[p] and i is not None), default=None) for p in groups}
    got = sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates.near_duplicates(docs).collect()), key=_key)
    assert got == sorted(((i, prints[i, t], first[prints[i, t]]) for i, t in TEXTS), key=_key)


def test_crowded_buckets_lose_no_link(spark):
    pick = random.Random(1)
    prints = {0} | {sum(1 << b for b in pick.sample(range(64), 2)) for _ in range(300)}
    table = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in prints], "fingerprint long")
    for limit in (5, 8192):
        roots = connected_components(near_duplicates.near_links(table, 3, limit))
        assert roots.select("node").distinct().count() == len(prints) and roots.select("root").distinct().count() == 1


def test_fingerprints_that_differ_in_the_sign_bit_are_linked(spark):
    table = spark.createDataFrame([(0,), (1 - (1 << 63),)], "fingerprint long")
    assert [sorted(r) for r in near_duplicates.near_links(table).distinct().collect()] == [[1 - (1 << 63), 0]]


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(201)}


def test_scores_match_plain_counts(spark, docs):
    def split(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]

    learnt = [split(t) for i, t in TEXTS if i is not None and i % 2]
    words, pairs = Counter(w for x in learnt for w in x), Counter(p for x in learnt for p in zip(["\n", *x], x))
    n, v = sum(words.values()), len(words)

    def score(text):
        single = [(words[w] + 1) / (n + v + 1) for w in split(text)]
        both = [0.3 * pairs[a, b] / words[a] + 0.7 * s if words[a] else s for a, b, s in zip(["\n", *split(text)], split(text), single)]
        return round(sum(map(math.log10, single)), 6), round(sum(map(math.log10, both)), 6)

    got = sorted(((r.doc_id, round(r.base_score, 6), round(r.score, 6)) for r in language_model.score_texts(docs, "doc_id % 2 = 1").collect()), key=_key)
    assert got == sorted(((i, *score(t)) for i, t in TEXTS), key=_key)


def test_personal_data_in_fixed_forms_and_in_context(spark):
    texts = [(1, "mail a.b@c.example, 10.0.0.256 or 10.0.0.25"), (2, "call +1 (212) 555-0101 card 4111 1111 1111 1111 no 4111111111111112"), (3, None)]
    texts += [(10 + i, f"the badge is {'ab12cd34' * 4}{i}") for i in range(4)] + [(20, "the badge is zz99yy88.")]
    found = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans] for r in personal_data.personal_data(_docs(spark, texts)).collect()}
    assert found[1] == [("email", 5, 18), ("ip", 34, 43)]
    assert found[2] == [("phone", 5, 22), ("card", 28, 47)]
    assert found[3] == [] and found[20] == [("secret", 13, 21)]
    masked = spark.sql(f"select {personal_data.masked('t', 's')} from values ('to a@b.c now', array(struct(3 as start, 0 as rank, 8 as end, 'email' as kind))) as x(t, s)")
    assert masked.first()[0] == "to <EMAIL> now"


def test_contexts_in_lists_and_long_chains(spark):
    keys = [f"{'ab12cd34' * 4}{i}" for i in range(4)]  # all identifiers are made up for the test
    texts = [(1, "".join(f"badge {k} " for k in keys) + "badge zz99yy88"), (2, "gate " + " gate ".join(f"qw12er{i}" for i in range(9)))]
    known = keys[:3]
    for name in ("north", "south", "east", "west", "upper", "lower"):
        new = [f"{name}77a", f"{name}77b"]
        texts += [(3, f"door {name} {x}") for x in known + new]
        known = [keys[0], *new]
    docs = _docs(spark, texts)
    rows = personal_data.personal_data(docs.withColumn("doc_id", F.xxhash64("text"))).join(docs.withColumn("doc_id", F.xxhash64("text")), "doc_id")
    found = {r.text[x.start:x.end] for r in rows.collect() for x in r.spans}
    assert "zz99yy88" in found and set(known) <= found and "qw12er5" not in found


def test_overlapping_personal_data_is_masked_whole(spark):
    docs = _docs(spark, [(1, "call +1 555 010 9999john@x.com now")])  # made up for the test
    found = personal_data.personal_data(docs).select("spans").join(docs.select("text"))
    assert found.select(F.expr(personal_data.masked())).first()[0] == "call <PHONE> now"


def test_stages_keep_and_drop_single_rows(spark, scratch):
    prose = [" ".join(f"{a} {w}" for a, w in zip(random.Random(i).choices(["the", "of", "and", "a"], k=100), _words(i, 100, 4000).split()))
             for i in range(4)]
    spark.createDataFrame([(1, prose[3])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _docs(spark, [(1, prose[0]), (1, prose[0]), (None, prose[0]), (2, prose[1]), (2, "too short"), (None, "short"), (None, prose[2]), (None, prose[3])])
    sound = corpus_pipeline.sound_documents(spark, docs, scratch)
    assert sorted(r.text for r in sound.collect()) == sorted([prose[0]] * 3 + prose[1:])
    single = corpus_pipeline.one_of_each_group(spark, sound, scratch)
    assert {(r.doc_id, r.text) for r in single.collect()} == {(1, prose[0]), (2, prose[1]), (None, prose[2]), (None, prose[3])} and single.count() == 4
    clean = corpus_pipeline.without_personal_data(spark, corpus_pipeline.without_benchmarks(spark, single, scratch), scratch)
    assert sorted(r.text for r in clean.collect()) == sorted(prose[:3])


def test_quality_counts_and_verdicts(spark):
    prose = [(i, " ".join(f"{a} {w}" for a, w in zip(random.Random(i).choices(["the", "of", "and", "a"], k=100), _words(i, 100, 4000).split())))
             for i in range(40)]
    odd = [(100, None), (101, "too short"), (102, "same words here " * 40), (103, " ".join(f"W{i}$$$###" for i in range(150)))]
    rows = {r.doc_id: r for r in quality.judge_quality(_docs(spark, prose + odd)).collect()}
    assert all(rows[i].kept for i, _ in prose) and not any(rows[i].kept for i, _ in odd)
    assert rows[102].n_repeat_words == 120 and rows[103].n_symbols == 900 and not rows[103].base_failed


def test_packing_is_gapless_and_tight(spark, docs):
    plan = packing.plan_bins({7: 3, 5: 4, 3: 5, 1: 2}, 10)
    assert sum(p[2] for p in plan) == 14 and max(p[4] + -(-p[2] // p[3]) for p in plan) == 6
    rows = packing.pack(packing.token_pieces(docs, capacity=512), 512).collect()
    bins: dict = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in bins.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))] and sum(spans[-1]) <= 512


def test_packing_places_the_tokens_themselves(spark, docs, scratch, monkeypatch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces: packed.append(pack(pieces)) or packed[-1])
    rows = packing.pack_documents_job(spark, scratch)
    want = packed[0].select("sequence_id", "offset", "length", F.crc32("ids")).collect()
    assert sorted(want) == sorted(rows.select("sequence_id", "offset", "length", "ids_crc32").collect())


def test_word_by_word_ids_are_those_of_the_whole_text():
    from tokenizers import Tokenizer

    with open(tokens.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    whole = Tokenizer.from_str(definition)
    texts = ["It's 2023, naïve Straße!\n\tTHE  end", "éà J̌", "", *[t for _, t in TEXTS if t]]
    for text, ids in zip(texts, tokens.encode_texts(definition, texts)):
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == whole.encode(text, add_special_tokens=False).ids


def test_records_come_back_from_their_slots(spark, docs, scratch):
    rows = training_order.write_in_training_order(training_order.token_sequences(docs, tokens=32), f"{scratch}/o", shard_records=50)
    want = {r.slot: r.ids_crc32 for r in rows.collect()}
    back = training_order.read_records(spark, f"{scratch}/o", 32, 50)
    assert sorted(want) == list(range(len(want))) and want == {r[0]: r[1] for r in back.select("slot", F.crc32("ids")).collect()}


def test_license_templates_want_their_exact_wording(spark):
    texts = [(1, "Released under the MIT License."), (2, "under the terms of the MIT-License"), (3, "under the old MIT license"), (4, None),
             (5, "Licensed under CC BY-NC 4.0.")]
    got = {r.doc_id: (r.labels, r.n_base, r.first_word, r.score) for r in licenses.license_marks(_docs(spark, texts)).collect()}
    assert got == {1: ("mit", 1, 1, 1.0), 2: ("mit", 0, None, 1.0), 3: ("", 0, None, 0.0), 4: ("", 0, None, 0.0), 5: ("cc-by-nc", 1, 2, 1.0)}


def test_benchmark_wording_is_found(spark, docs):
    item = " ".join(_words(4, 150).split()[20:70])
    items = spark.createDataFrame([(1, item), (2, _words(99, 40)), (3, None), (4, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.similarity) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert got == {(9, 1, 1.0), (10, 1, 1.0)}


def test_benchmark_wording_is_found_in_shorter_texts(spark):
    words = _words(7, 50, 4000).split()
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = _docs(spark, [(1, " ".join(words[:-1])), (2, " ".join(words[9:])), (3, " ".join(words[10:]))])
    got = {(r.doc_id, r.first_word, r.n_words, r.similarity) for r in decontamination.benchmark_matches(texts, items).collect()}
    assert got == {(1, 0, 49, 45 / 46), (2, 0, 41, 37 / 46)}


def test_shards_are_contiguous_and_even(spark, docs):
    rows = sharding.balanced_shards(docs, 3).collect()
    assert len(rows) == len(TEXTS)
    ordered = sorted(rows, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id or 0 for r in ordered] == sorted(r.doc_id or 0 for r in rows)
    assert all([r.slot for r in ordered if r.shard == s] == list(range(sum(r.shard == s for r in rows))) for s in range(3))


def test_shards_hold_whole_documents(spark, docs):
    sharded = sharding.balanced_shards(docs, 3)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(_key, sharded.select(docs.columns).collect())) == sorted(map(_key, docs.collect()))


def test_repeated_passages_match_all_windows(spark, docs):
    size = 60
    data = [(i, (t or "").encode()) for i, t in TEXTS]
    seen = Counter(d[k:k + size] for _, d in data for k in range(len(d) - size + 1))
    want = []
    for i, d in data:
        gone = {b for k in range(len(d) - size + 1) if seen[d[k:k + size]] > 1 for b in range(k, k + size)}
        want.append((i, hashlib.sha256(bytes(x for k, x in enumerate(d) if k not in gone)).hexdigest()))
    got = [(r.doc_id, hashlib.sha256(r.kept).hexdigest()) for r in repeated_text.repeated_passages(docs, size).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_empty_tables_give_empty_results(spark):
    none = _docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(none), language_model.score_texts(none, "true"), personal_data.personal_data(none),
                   quality.judge_quality(none), packing.pack(packing.token_pieces(none)), licenses.license_marks(none),
                   decontamination.benchmark_matches(none, items), sharding.balanced_shards(none),
                   repeated_text.repeated_passages(none)):
        assert result.count() == 0


def test_repeats_that_begin_and_end_anywhere(spark):
    pick, size = random.Random(5), 60
    passages = ["".join(pick.choices("abcd", k=n)) for n in (59, 60, 61, 75, 76, 77, 140, 400)] + ["xy" * 70]
    texts = {i: "".join(pick.choice(passages)[pick.randrange(12):] + "".join(pick.choices("efg", k=pick.randrange(1, 30))) for _ in range(5)) for i in range(40)}
    places = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    got = {r.doc_id: r.kept.decode() for r in repeated_text.repeated_passages(_docs(spark, texts.items()), size).collect()}
    for i, text in texts.items():
        gone = {k for at in range(len(text) - size + 1) if places[text[at:at + size]] > 1 for k in range(at, at + size)}
        assert got[i] == "".join(c for k, c in enumerate(text) if k not in gone)


def test_new_words_share_the_ids_of_their_runs():
    """Made-up words that differ in case and in the marks around them."""
    with open(tokens.tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    tokens._state.clear()
    a, b, c = tokens.encode_texts(definition, ["thérintal", "Thérintal!!", "THÉRINTAL's"])
    assert b.startswith(a) and c.startswith(a) and set(tokens._state["runs"]) == {"thérintal", "!!", "'s"}
