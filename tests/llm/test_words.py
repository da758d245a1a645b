"""Hashes tell patterned words apart, and a text never depends on its neighbours."""

import numpy as np
import pyarrow as pa

from termtally.llm.words import letters_of, order_in_texts, phrase_hashes, word_hashes, words_of


def _pattern(steps, a="a", b="b"):
    """A word of 2**steps letters in which both halves mirror each other."""
    for _ in range(steps):
        a, b = a + b, b + a
    return a, b


def test_patterned_words_differ():
    words = words_of(pa.array([" ".join([*_pattern(12), *_pattern(10), *_pattern(11), "a", "b", "a"])], pa.large_string()))
    hashes = word_hashes(words)
    assert len(set(hashes.tolist())) == 8 and hashes[-1] == hashes[-3]


def test_phrases_are_equal_wherever_they_stand():
    texts = ["x y one two three", "one two three", "two one three"] + ["w " * 200_000 + "one two three"]
    words = words_of(pa.array(texts, pa.large_string()))
    phrase, at = phrase_hashes(words, word_hashes(words), 3)
    last = {int(d): int(h) for d, h in zip(words.doc[at], phrase)}
    assert last[0] == last[1] == last[3] != last[2]


def test_letters_of_a_text_stay_the_same_after_any_other():
    def letters(texts):
        data, offsets = letters_of(pa.array(texts, pa.large_string()))
        return [data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
    texts = ["x.", " Abc", "", "1", "!?a  b", " ", "\n"]
    assert letters(texts) == [letters([t])[0] for t in texts]
    assert letters([" Abc"]) == [b" abc"]
    assert np.array_equal(letters_of(pa.array([], pa.large_string()))[1], [0])


def test_order_in_texts_keeps_equal_keys_in_place():
    pick = np.random.default_rng(1)
    for doc in (np.sort(pick.integers(0, 9, 500)), np.append(np.arange(50), pick.integers(0, 50, 9)), np.zeros(0, int)):
        key = pick.integers(0, 20, len(doc)).astype(np.uint64)
        assert order_in_texts(doc, key).tolist() == np.lexsort((key, doc)).tolist()
