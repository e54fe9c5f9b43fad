"""Encoding word by word gives the same ids as encoding whole texts."""

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pomona.llm import packing, tokens

ODD = ["a. b", "..", "Don't. it's, x!? 5. 5.5. a<|endoftext|>b <|ENDOFTEXT|> c.", "É. é. ß. ı. İ. x\xa0y.", "", "\xa0", "  z.", "é. É",
       None, "中文。中文", "a" * 3000 + "."]


@pytest.mark.parametrize("specials", [False, True])
@pytest.mark.parametrize("room", [60, 5000])
def test_words_are_encoded_like_texts(monkeypatch, room, specials):
    monkeypatch.setattr(tokens, "CACHED_WORDS", room)  # the small one has to forget words again and again
    tokenizer = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    quick, plain = (tokens.TextEncoder(tokenizer, by_word, specials) for by_word in (True, False))
    rng = random.Random(7)
    pool = ["".join(rng.choice("abcdeéß-,.!5'") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    for _ in range(30):
        texts = pa.array([" ".join(rng.choice(pool[:40] if rng.random() < 0.8 else pool) for _ in range(20)) for _ in range(8)] + ODD)
        for got, want in zip(quick.encode(texts, 2), plain.encode(texts, 2)):
            assert np.array_equal(got, want)


def test_fullest_combination_equals_trying_all():
    rng = random.Random(2)
    for _ in range(300):
        pieces = sorted((rng.randint(1, 30) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = {k: pieces.count(k) for k in pieces}
        room = rng.randint(0, 60)
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        sums = {sum(c) for size in range(len(pieces) + 1) for c in combinations(pieces, size)}
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
