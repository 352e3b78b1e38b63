"""Token ids of whole texts, with each word encoded once per worker."""

from __future__ import annotations

import hashlib
import os
import string
from array import array
from collections.abc import Callable

import numpy as np

#: Separators for ``str.split`` that tokenizer patterns treat as ordinary characters.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: Words kept per worker before the memory of words starts anew.
MAX_WORDS = 1_500_000
_LONGEST_KEPT = 40

#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the
#: others, in order, as the characters from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SHOWN)))}

#: White space that a text can't be cut behind: a space after it belongs to one run.
_RUNS = [c + " " for c in map(chr, range(0x3001)) if c.isspace()]
_ASCII_RUNS = [r for r in _RUNS if r.isascii()]
#: White space other than the usual spaces and line ends.
_RARE = [r[0] for r in _RUNS if r[0] not in f" \n{_NOT_SPACE}"]
#: Stands for a line end right before a word; texts with this character stay whole.
_LINE_END = _NOT_SPACE[0]

_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoder(spec: str) -> "WordEncoder":
    """This worker's encoder for the contents of a tokenizer file."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, but word by word.

    Both supported kinds of tokenizer split a text before each single space
    that follows a non-space, and between a letter or digit and punctuation;
    no token crosses such a place.  Words can therefore be encoded alone and
    their ids joined.  Texts with other runs of white space in a tokenizer
    that keeps spaces are encoded whole.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.lead = " " if self._ids(["a b"])[0] != self._ids(["a  b"])[0] else ""
        self.known: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        self.tails: dict[str, bytes] = {}
        self.apart = [*_NOT_SPACE, *(t.content for t in added.values())]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _ids_of_words(self, words: list[str], lead: str = "") -> list[bytes]:
        """As ``_ids`` for single words: plain Latin ones go straight to the model."""
        tokenize, lower = self.tokenizer.model.tokenize, not self.lead
        sign, ids, other = lead.translate(_BYTE_SIGNS), {}, []
        for w in words:
            if w.isalpha() and (w.isascii() or max(w) < "\u0130"):
                raw = w.lower() if lower else w
                if not w.isascii():
                    raw = raw.encode().decode("latin-1").translate(_BYTE_SIGNS)
                ids[w] = array("I", [t.id for t in tokenize(sign + raw)]).tobytes()
            else:
                other.append(w)
        ids.update(zip(other, self._ids([lead + w for w in other]) if other else []))
        return [ids[w] for w in words]

    def _words(self, text: str) -> list[str] | None:
        """The words between which the text can be cut; None: it has to stay whole."""
        if any(c in text for c in self.apart):
            return None
        if not self.lead:
            return text.split()
        if not any(c in text for c in _RARE):
            if text == " " or "  " in text or "\n " in text:
                return None
            if "\n\n" not in text and " \n" not in text:
                text = text.replace("\n", f" {_LINE_END}")
            return text.split(" ")
        runs = _ASCII_RUNS if text.isascii() else _RUNS
        return None if text == " " or any(r in text for r in runs) else text.split(" ")

    def _learn(self, words: set[str]) -> None:
        """Adds ``words`` to the known ones; punctuation at a word's end is looked up apart."""
        known, tails, stems, cut = self.known, self.tails, set(), []
        lines = [w for w in words if w.startswith(_LINE_END)]
        if lines:
            end = self._ids(["\n"])[0]
            known.update((w, end + ids) for w, ids in zip(lines, self._ids_of_words([w[1:] for w in lines])))
        for w in words.difference(lines):
            stem = w.rstrip(string.punctuation)
            if stem and stem != w and stem[-1] < "\u0130" and stem[-1].isalnum():
                tail = w[len(stem):]
                if tail not in tails:
                    tails[tail] = self._ids([tail])[0]
                cut.append((w, stem, tail))
                if stem not in known:
                    stems.add(stem)
            else:
                stems.add(w)
        stems = list(stems)
        known.update(zip(stems, self._ids_of_words(stems, self.lead)))
        for w, stem, tail in cut:
            known[w] = known[stem] + tails[tail]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self._words(t) for t in texts]
        whole = [t for t, p in zip(texts, parts) if p is None]
        if self.lead:  # the first word of a text has no space before it
            firsts = self._ids_of_words([p[0] for p in parts if p is not None])
            parts = [p if p is None else p[1:] for p in parts]
        else:
            firsts = [b""] * (len(texts) - len(whole))
        new: set[str] = set()
        for p in parts:
            if p:
                new.update(p)
        known = self.known
        unknown = new.difference(known)
        if len(known) + len(unknown) > MAX_WORDS:
            known.clear()
            unknown = new
        self._learn(unknown)
        first, rest = iter(firsts), iter(self._ids(whole) if whole else [])
        out = [next(rest) if p is None else next(first) + b"".join(map(known.__getitem__, p))
               for p in parts]
        for w in unknown:
            if len(w) > _LONGEST_KEPT:
                known.pop(w, None)
        return out


def slices(items: list, size: Callable, most: int) -> list[list]:
    """``items`` in runs of about ``most`` in total ``size``, so that a task's
    memory does not follow the length of its batches."""
    runs, total = [[]], 0
    for x in items:
        if runs[-1] and total + size(x) > most:
            runs.append([])
            total = 0
        runs[-1].append(x)
        total += size(x)
    return runs
