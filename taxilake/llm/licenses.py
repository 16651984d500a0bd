"""License wording in documents, by templates with markup.

A template is license text in which ``[...]`` marks optional wording and
``{n}`` stands for up to ``n`` words of the user's own (names, years, titles).
Each template is compiled into one automaton over words. It accepts only texts
whose mandatory wording is there word for word; punctuation, case and line
breaks play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.sources.tables import read_table

# Short phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label and wording of license grants and notices.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
        copies or substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: [1.] Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution."""),
    ("mit", "under the [terms of the] MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 [(the License)]"),
    ("gpl-3", "licensed under the [terms of the] GNU General Public License, version 3 [or [(at your option)] any later version]"),
    ("gpl-3", """under the terms of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License"""),
    ("cc-by-nc", "licensed under [a] [the] CC BY-NC {1} [License]"),
    ("cc-by-nc", "licensed under [a] [the] Creative Commons Attribution-NonCommercial {2} [International] License"),
]

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, spans array<struct<label:string,first:long,last:long>>")

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def word_line(text: str | None) -> tuple[bytes, int]:
    """The words of a text between single spaces, and their number."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    return b" " + b" ".join(words) + b" ", len(words)


def phrase_places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Where a phrase stands in a line of words, overlapping places included."""
    at = line.find(phrase)
    while at >= 0:
        yield at
        at = line.find(phrase, at + 1)


def word_numbers(line: bytes, places: Iterable[int]) -> Iterator[int]:
    """The numbers of the words that begin at ``places``, which must rise; the line is read once."""
    before, number = 0, 0
    for at in places:
        number += line.count(b" ", before, at)
        before = at
        yield number


def compile_template(template: str) -> re.Pattern[bytes]:
    """The automaton of a template, over a line of words. A leading mandatory word keeps the search fast."""
    out = []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
        if part == "[":
            out.append(b"(?:")
        elif part == "]":
            out.append(b")?")
        elif part[0] == "{":
            out.append(b"(?: [^ ]+){0,%d}?" % int(part[1:-1]))
        else:
            out += [b" " + re.escape(w) for w in word_line(part)[0].split()]
    return re.compile(b"".join(out) + b"(?= )")


def license_marks(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels and the places of license wording in every document.

    ``spans`` holds the label and the first and last word of each accepted
    template. ``score`` is 1 if a template is accepted, 0.5 if only a phrase
    names a license, else 0. A null text is an empty one; each input row gives
    one row, and labels are distinct and sorted.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, compile_template(t)) for label, t in templates]
        named = [(b" " + p.encode() + b" ", label) for p, label in phrases.items()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                line, n_words = word_line(text.as_py())
                places, base, spans = [], set(), []
                for phrase, label in named:
                    found = list(word_numbers(line, phrase_places(line, phrase)))
                    places += found
                    base |= {label} if found else set()
                for label, automaton in automata:
                    ends = [(m.start(), m[0].count(b" ")) for m in automaton.finditer(line)]
                    spans += [{"label": label, "first": first, "last": first + words - 1}
                              for first, (_, words) in zip(word_numbers(line, (at for at, _ in ends)), ends)]
                rows.append((doc_id, n_words, len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | {s["label"] for s in spans})),
                             1.0 if spans else 0.5 if base else 0.0, spans))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], names=_NAMES) if rows else _NONE

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(scan, RESULT)


_NAMES = [x.split()[0] for x in RESULT.split(", ")]
_KINDS = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64(),
          pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))]
_NONE = pa.RecordBatch.from_arrays([pa.array([], k) for k in _KINDS], names=_NAMES)


def license_marks_job(spark: SparkSession, base: str) -> DataFrame:
    """Label the license wording of all documents."""
    return license_marks(read_table(spark, base, "documents")).drop("spans")
