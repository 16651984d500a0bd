"""Token ids of whole texts, with a public tokenizer file.

The tokenizer never joins characters across white space, so a text's ids are
those of its words in turn. Each Python worker remembers the ids of the words
that it has met. New words in plain Latin letters are cut into runs of letters,
digits and marks, as the tokenizer does, and each run is looked up in its model;
other new words go through the whole tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import islice
from struct import pack

import numpy as np

WORDS_KEPT = 700_000
# New words of this much text go through the tokenizer in one call, which costs far more than a word.
CHARS_AT_ONCE = 1 << 20
RUNS_KEPT = 400_000

# Letters that stay as they are under every edition of Unicode and every normal form.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN_WORD = re.compile(f"[!-~{LATIN}]+")
# How the word-end tokenizer cuts a text, and the same cut of a plain word.
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_RUNS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^0-9{LATIN}]+")
# Byte-level models write each byte as one visible character.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + n for n, b in enumerate(sorted(set(range(256)).difference(_VISIBLE)))}

_state: dict = {}


def byte_level(text: str) -> str:
    """The text as the model of a byte-level tokenizer spells it."""
    return text.encode().decode("latin-1").translate(_BYTES)


class _Runs(dict):
    """Token ids of runs of characters, each looked up in the model when first asked for."""

    def __init__(self, model) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, run: str) -> bytes:
        if len(self) >= RUNS_KEPT:
            self.clear()
        found = self.model.tokenize(run if run.isascii() else byte_level(run))
        ids = self[run] = pack(f"<{len(found)}I", *[t.id for t in found])
        return ids


def _cuts_runs(definition: str) -> bool:
    """Whether the tokenizer lower-cases texts and cuts them as ``_RUNS`` does."""
    layout = json.loads(definition)
    steps = (layout["normalizer"] or {}).get("normalizers", [])
    cutters = (layout["pre_tokenizer"] or {}).get("pretokenizers", [])
    return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and steps[1]["pattern"] == {"Regex": r"\s+"}
            and [c["type"] for c in cutters] == ["Split", "ByteLevel"] and cutters[0]["pattern"] == {"Regex": _CUT}
            and cutters[0]["invert"] and cutters[0]["behavior"] == "Removed"
            and not cutters[1]["add_prefix_space"] and not cutters[1]["use_regex"]
            and all(t["content"].startswith("<|") and not t["normalized"] for t in layout["added_tokens"]))


def _word_ids(words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Each word with its token ids."""
    runs, others = _state["runs"], []
    for word in words:
        text = word.decode()
        if runs is not None and _PLAIN_WORD.fullmatch(text) and "<|" not in text:
            yield word, b"".join([runs[run] for run in _RUNS.findall(text.lower())])
        else:
            others.append((word, text))
    if others:
        found = _state["tokenizer"].encode_batch_fast([text for _, text in others], add_special_tokens=False)
        yield from ((word, np.array(x.ids, "<u4").tobytes()) for (word, _), x in zip(others, found))


def tokenizer_file() -> str:
    """Default tokenizer: the word-end BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _groups(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``CHARS_AT_ONCE`` characters or one longer text."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= CHARS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def encode_texts(definition: str, texts: list[str | None]) -> Iterator[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
    if _state.get("definition") != definition:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        _state.update(definition=definition, tokenizer=tokenizer, words={}, runs=_Runs(tokenizer.model) if _cuts_runs(definition) else None)
    known = _state["words"]
    for group in _groups(texts):
        split = [text.encode().split() for text in group]
        new = set().union(*split).difference(known)
        if len(known) + len(new) > WORDS_KEPT:
            # The words met first are the common ones.
            known = _state["words"] = dict(islice(known.items(), WORDS_KEPT // 2))
            new = set().union(*split).difference(known)
        known.update(_word_ids(new))
        for words in split:
            yield b"".join(map(known.__getitem__, words))
