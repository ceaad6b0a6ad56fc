"""Token ids of texts, encoding each distinct word once.

Tokenizers that work on bytes or on sentence pieces never join characters across a single space before a visible
character. Words cut there can be encoded apart from each other and looked up when they come again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import islice

import numpy as np

#: Words with a space before them to their ids, one after another, and the number of ids of each.
WordEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_ODD_SPACE = re.compile(r" (?:\s|$)")
_WORD_START = re.compile(r" (?=\S)")
#: Latin letters, perhaps with a comma or full stop, which are tokens of their own.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,]?)").fullmatch


def has_odd_spaces(text: str) -> bool:
    """Whether a space stands at the end or beside other white space."""
    return _ODD_SPACE.search(text) is not None


def split_words(text: str) -> list[str]:
    """``text`` cut at every single space before a visible character. These spaces are left out."""
    return _WORD_START.split(text) if has_odd_spaces(text) else text.split(" ")


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


class WordTokens:
    """Token ids of words with a space before them, from several tokenizers at once.

    All is forgotten when more than ``max_words`` words are known, so memory stays bounded.
    """

    def __init__(self, encoders: list[WordEncoder], max_words: int = 1_000_000):
        self.encoders, self.max_words = encoders, max_words
        self._reset()

    def _reset(self) -> None:
        self.index, self.known = _Numbers(), 0
        self.ids = [np.empty(1 << 16, np.uint16) for _ in self.encoders]
        self.starts = [np.zeros(1 << 16, np.int64) for _ in self.encoders]

    def _learn(self) -> None:
        n, total = self.known, len(self.index)
        words = list(islice(reversed(self.index), total - n))[::-1]
        for i, encode in enumerate(self.encoders):
            ids, counts = encode(words)
            while total + 1 > len(self.starts[i]):
                self.starts[i] = np.concatenate([self.starts[i], np.zeros_like(self.starts[i])])
            begin = self.starts[i][n]
            while begin + len(ids) > len(self.ids[i]):
                self.ids[i] = np.concatenate([self.ids[i], np.empty_like(self.ids[i])])
            self.ids[i][begin:begin + len(ids)] = ids
            self.starts[i][n + 1:total + 1] = begin + np.cumsum(counts)
        self.known = total

    def lookup(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """From each tokenizer the ids of all ``words`` and the number of ids of each word."""
        if len(self.index) > self.max_words:
            self._reset()
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        if len(self.index) > self.known:
            self._learn()
        found = []
        for ids, starts in zip(self.ids, self.starts):
            begins = starts[at]
            lengths = starts[at + 1] - begins
            shift = begins - np.cumsum(lengths) + lengths
            found.append((ids[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths))
        return found


def byte_level_tokenizer(path: str, plain_specials: bool = False):
    """The tokenizer in the file ``path``. With ``plain_specials`` the strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def byte_level_words(tokenizer) -> WordEncoder:
    """Encodes words with a byte-level tokenizer that splits letters from marks.

    Plain words go to the tokenizer's model in one call; the ids that begin with a space part them again.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer(tokenizer.model)
    model.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=True, use_regex=False)])
    vocabulary = tokenizer.get_vocab()
    spaced = np.zeros(max(vocabulary.values()) + 1, bool)
    spaced[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
    marks = {"": -1, ".": vocabulary["."], ",": vocabulary[","]}

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [_PLAIN(w) for w in words]
        plain = np.fromiter((m is not None for m in found), bool, len(found))
        cores = [m[1] for m in found if m]
        ids = np.array(model.encode_batch_fast([" ".join(cores)])[0].ids, np.int64)
        firsts = np.flatnonzero(spaced[ids])
        ends = np.append(firsts[1:], len(ids))[:len(firsts)]
        mark = np.fromiter((marks[m[2]] for m in found if m), np.int64, len(cores))
        ids = np.insert(ids, ends[mark >= 0], mark[mark >= 0])
        others = [e.ids for e in tokenizer.encode_batch_fast([" " + w for w, m in zip(words, found) if not m], add_special_tokens=False)]
        counts = np.empty(len(words), np.int64)
        counts[plain] = ends - firsts + (mark >= 0)
        counts[~plain] = np.fromiter(map(len, others), np.int64, len(others))
        out, at = np.empty(counts.sum(), np.int64), np.repeat(plain, counts)
        out[at] = ids
        out[~at] = np.fromiter((i for e in others for i in e), np.int64)
        return out, counts

    return encode
