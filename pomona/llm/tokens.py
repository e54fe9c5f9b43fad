"""Token ids of whole texts, from any tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pomona.llm.words import SPACE_SEPARATED, WordIndex, Words, return_memory, split_words, utf8

CACHED_WORDS = 500_000
_AT_ONCE = 1000
_CASED = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))
_STOPS = np.isin(np.arange(256), list(b".,;:!?"))
_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789"))
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def _without_stops(words: Words) -> Words:
    """Make a mark that ends a word of letters a word of its own, so that both are known sooner."""
    data = np.frombuffer(words.data, np.uint8)
    stopped = (words.ends - words.starts > 1) & _STOPS[data[words.ends - 1]] & _LETTERS[data[words.ends - 2]]
    after = np.concatenate([[0], np.cumsum(stopped)])
    word = np.repeat(np.arange(len(stopped)), 1 + stopped)
    stop = np.flatnonzero(stopped) + after[1:][stopped]  # where the marks stand now
    starts, ends = words.starts[word], words.ends[word]
    starts[stop] = ends[stop] - 1
    ends[stop - 1] -= 1
    return Words(words.data, words.offsets + after[words.offsets], starts, ends)


class TextEncoder:
    """Encodes columns of texts.

    ``by_word`` suits tokenizers that ignore white space and case and part letters from
    punctuation: each distinct word is then encoded once and its ids are kept, at most
    ``CACHED_WORDS`` of them at a time, which gives the same ids several times faster. When they are
    too many, those go that were not met again.

    The strings of special tokens in a text give those tokens, or with ``plain_specials`` ordinary ones.
    """

    def __init__(self, tokenizer: str, by_word: bool, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
        self.by_word, self.plain_specials, self._text, self._loaded = by_word, plain_specials, tokenizer, None
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = None
        if suffix:
            self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
            self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._keep(np.zeros(0, np.int64))

    @property
    def tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self._text)
            self._loaded.encode_special_tokens = self.plain_specials
        return self._loaded

    def rest(self) -> None:
        """Give up the tokenizer until the next new word; the known ones stay. For workers that may lie idle."""
        self._loaded = None
        return_memory()

    def _keep(self, kept: np.ndarray) -> None:
        """Forget all words but these."""
        keys = self.index.keys[kept] if len(kept) else np.zeros(0, np.uint64)
        ids, sizes = (self._ids_of(kept), self.length[kept]) if len(kept) else (np.zeros(0, np.int32), np.zeros(0, np.int32))
        self.index = WordIndex(keys, CACHED_WORDS)
        self.start, self.length = np.zeros(CACHED_WORDS, np.int32), np.zeros(CACHED_WORDS, np.int32)
        self.start[:len(kept)], self.length[:len(kept)] = np.cumsum(sizes) - sizes, sizes
        self.ids, self.used = np.zeros(max(4 * CACHED_WORDS, 2 * len(ids)), np.int32), len(ids)
        self.ids[:len(ids)] = ids
        self.again = np.zeros(CACHED_WORDS, bool)

    def _ids_of(self, place: np.ndarray) -> np.ndarray:
        size = self.length[place]
        before = np.cumsum(size, dtype=np.int64) - size
        return self.ids[np.repeat(self.start[place] - before, size) + np.arange(int(size.sum()))]

    def _encode(self, words: list[str], plain: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has; ``plain`` words have nothing but letters."""
        if plain and self.closes is not None:  # each ends with its only token that closes a word, so they need no call each
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
            ends = np.flatnonzero(self.closes[ids])
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=-1)
        each = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(each), np.int32), np.array(list(map(len, each)), np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([_PLAIN.fullmatch(w) is not None for w in words])
        order = np.argsort(~plain, kind="stable")
        cuts = sorted({*range(0, len(words), _AT_ONCE), int(plain.sum()), len(words)})
        for a, b in zip(cuts, cuts[1:]):  # a few at a time: their encodings are large objects
            ids, size = self._encode([words[i] for i in order[a:b]], bool(plain[order[a]]))
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids) // 2), np.int32)])
            at = self.index.size + a
            self.start[at:at + len(size)] = self.used + np.cumsum(size) - size
            self.length[at:at + len(size)] = size
            self.ids[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        self.index.add(hashes[order])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text, and each text's offset (one more than texts)."""
        if not self.by_word:
            each = self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            size = np.array([len(e.ids) + 1 for e in each], np.int64)
            return (np.fromiter((i for e in each for i in (*e.ids, end)), np.uint32, int(size.sum())),
                    np.concatenate([[0], np.cumsum(size)]))
        raw = utf8(texts)[0].tobytes()
        # combining marks (first byte CC or CD) may join with a capital differently than with a small letter,
        # and special tokens are told apart by case
        cased = b"\xcc" in raw or b"\xcd" in raw or b"<|" in raw
        words = split_words(texts, _CASED if cased else SPACE_SEPARATED)
        if not cased:
            words = _without_stops(words)
        place = self.index.find(words.hashes)
        self.again[place[place >= 0]] = True
        new, first = np.unique(words.hashes[place < 0], return_index=True)
        if len(new):
            if self.index.size + len(new) > CACHED_WORDS:
                self._keep(np.flatnonzero(self.again) if 2 * self.again.sum() < CACHED_WORDS else np.zeros(0, np.int64))
                place = self.index.find(words.hashes)
                new, first = np.unique(words.hashes[place < 0], return_index=True)
                if self.index.size + len(new) > CACHED_WORDS:
                    half = len(texts) // 2
                    if not half:
                        return TextEncoder(self._text, False, self.plain_specials).encode(texts, end)
                    a, b = self.encode(texts[:half], end), self.encode(texts[half:], end)
                    return np.concatenate([a[0], b[0]]), np.concatenate([a[1], a[1][-1] + b[1][1:]])
            first = np.flatnonzero(place < 0)[first]
            self._learn(new, [words.data[a:b].decode() for a, b in zip(words.starts[first], words.ends[first])])
            place = self.index.find(words.hashes)
        size, counts = self.length[place], np.diff(words.offsets)
        before = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        offsets = before[words.offsets] + np.arange(len(counts) + 1)
        out = np.empty(int(offsets[-1]), np.uint32)
        body = np.ones(len(out), bool)
        body[offsets[1:] - 1] = False
        out[offsets[1:] - 1] = end
        out[body] = self._ids_of(place)
        return out, offsets


@lru_cache(maxsize=1)
def encoder(tokenizer: str, by_word: bool) -> TextEncoder:
    """One encoder per worker process, kept between its tasks."""
    return TextEncoder(tokenizer, by_word)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
