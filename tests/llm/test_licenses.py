"""License wording against a plain loop over the words; texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from taxilake.llm import licenses


def _plain(text):
    """Number of words, and the label and first word of every phrase that stands in a text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_phrases_match_a_plain_loop(spark):
    pick = random.Random(5)
    parts = ["under the MIT license", "Apache-License, version 2", "cc by", "nc", "by-nc", "the", "\n", "Ünder", "2", "under", "..", "cc by nc cc"]
    texts = [None, "", " ", *(" ".join(pick.choices(parts, k=n)) for n in range(1, 120))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in licenses.license_marks(docs).collect():
        n, found = _plain(texts[r.doc_id])
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found})) and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""}


def test_one_phrase_through_a_long_text(spark):
    docs = spark.createDataFrame([(1, "under the mit license " * 250_000)], "doc_id long, text string")
    begun = time.monotonic()
    row = licenses.license_marks(docs).first()
    assert time.monotonic() - begun < 60
    assert (row.n_base, row.first_word, row.last_word) == (250_000, 0, 999_996)
    assert [(s.first, s.last) for s in row.spans[-2:]] == [(999_992, 999_995), (999_996, 999_999)]
