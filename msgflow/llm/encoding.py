"""Token ids of whole texts, with the ids of repeated words remembered.

The word tokenizer splits at white space and between letters and full stops or
commas before it merges anything, so the ids of a text are the ids of those
parts in order. Most parts of a corpus repeat; only new ones go through the
tokenizer. Texts for which that split might not hold go through it whole.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_LETTERS = "a-zß-öø-ÿ"
# Runs of small Latin letters that end at white space, a full stop or a comma; else all up to white space.
_PART = re.compile(rf"[{_LETTERS}]++(?=[ \t\r\n.,]|\Z)|[^ \t\r\n]+")
_WORD = re.compile(rf"[{_LETTERS}]+\Z")
_REMEMBERED = 500_000


class _Parts(dict):
    """Part of a text -> its number; the ids of a part are learnt when it is first looked up.

    The first ``_REMEMBERED`` parts stay, as common ones come early. Numbers of
    further parts hold until ``forget`` is called.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        small = [chr(c) for c in range(ord("a"), 256) if _WORD.match(chr(c))]
        self.as_bytes = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in small}
        self.known = 0
        self.flat = np.empty(1 << 20, np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.start = np.zeros(_REMEMBERED + 2, np.int32)  # part k has the ids flat[start[k]:start[k + 1]]

    def __missing__(self, part: str) -> int:
        if _WORD.match(part):
            ids = [t.id for t in self.model.tokenize(part.translate(self.as_bytes))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        k = self.known
        begin = int(self.start[k])
        end = begin + len(ids)
        if end > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty(max(len(self.flat), len(ids)), self.flat.dtype)])
        if k + 2 > len(self.start):
            self.start = np.concatenate([self.start, np.zeros(len(self.start), np.int32)])
        self.flat[begin:end] = ids
        self.start[k + 1] = end
        self.known += 1
        if k < _REMEMBERED:
            self[part] = k
        return k

    def forget(self) -> None:
        self.known = len(self)


class WordEncoder:
    """Encodes texts with one tokenizer file; remembers a bounded number of parts between texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.parts = _Parts(self.tokenizer)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        try:
            text.encode("latin-1")
            whole = "<|" in text  # special tokens are found before letters are made small
        except UnicodeEncodeError:
            whole = True
        if whole:
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        parts = self.parts
        parts.forget()
        at = np.array(list(map(parts.__getitem__, _PART.findall(text.lower()))), np.int64)
        begin = parts.start[at]
        lengths = parts.start[at + 1] - begin
        shift = np.repeat(begin - np.cumsum(lengths) + lengths, lengths)
        return parts.flat[shift + np.arange(len(shift))].astype(np.uint32)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process; later tasks of the process find its memory filled."""
    return WordEncoder(path)
