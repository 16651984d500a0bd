"""Personal data of fixed form against plain regular expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from taxilake.llm import personal_data


def _luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(_digits(t)) <= 19 and _luhn(_digits(t))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(_digits(t)) <= 15),
]


def _plain(text):
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(PLAIN)
                  for m in re.finditer(pattern, text or "") if valid(m[0]))


def test_fixed_forms_match_plain_expressions(spark):
    pick = random.Random(3)
    parts = ["a.b@c.example", "@", ".", " ", " ", "-", "10.0.0.1", "256.1", ".7", "4111 1111 1111 1111", "4111-1111", "0", "+1 (212) 555-0101", "+49",
             "ü", "\U0001F600", "\n", "word", "4222222222222", "+", "x@y"]
    texts = [None, "", *("".join(pick.choices(parts, k=n)) for n in range(1, 400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data(docs).collect():
        assert [tuple(x) for x in r.base] == _plain(texts[r.doc_id])
        assert set(r.base) <= set(r.spans)


def test_a_text_of_many_numbers_takes_seconds(spark):
    text = " ".join(f"{i % 256}.1.2.3 row {i}" for i in range(50_000))
    begun = time.monotonic()
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert time.monotonic() - begun < 90
    assert [tuple(x) for x in row.base] == _plain(text) and len(row.base) == 50_000


def test_contexts_hold_whole_words(spark):
    """The word before each badge is longer than a short window of characters."""
    label = "identification" * 6
    keys = [f"{'ab12cd34' * 4}{i}" for i in range(4)]
    texts = [f"{label} badge {k}" for k in keys] + [f"{label} badge zz99yy88", f"x{label} badge uu77vv66"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[r.doc_id][x.start:x.end] for r in personal_data.personal_data(docs).collect() for x in r.spans}
    assert found == {*keys, "zz99yy88"}
