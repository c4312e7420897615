"""Vectorised word hashes against plain splitting."""

import random

from loginwatch.llm.words import ALPHANUMERIC, SPACED, hash_words


def test_equal_words_have_equal_hashes():
    draw = random.Random(2)
    texts = ["".join(draw.choices("aB é\t\n-\x00\x7f\x85日1", k=draw.choice([0, 1, 5, 400]))) for _ in range(300)]
    texts += [None, "", "x" * 3_000_000, "end"]
    for table in (ALPHANUMERIC, SPACED):
        seen = {}
        hashed = list(hash_words(texts, table))
        assert len(hashed) == len(texts)
        for text, own in zip(texts, hashed):
            words = (text or "").encode().translate(table).split()
            assert len(words) == len(own)
            for word, value in zip(words, own.tolist()):
                assert seen.setdefault(word, value) == value
        assert len(set(seen.values())) == len(seen)
    assert list(hash_words([], SPACED)) == []
