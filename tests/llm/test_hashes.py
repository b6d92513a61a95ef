"""Hashes of words tell apart words made to collide. All words here are made up for the tests."""

import numpy as np

from termtrends.llm import wordscan
from termtrends.llm.near_duplicates import near_duplicate_groups
from termtrends.llm.substrings import remove_repeats


def doubled(levels):
    """Two words of two letters that any polynomial modulo a power of two hashes alike."""
    word, other = "a", "b"
    for _ in range(levels):
        word, other = word + other, other + word
    return word, other


def hashes(*words):
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return wordscan.find_words(data, np.array([0, len(data)])).hash.tolist()


def test_words_that_collide_in_polynomials_differ():
    for levels in range(13):
        first, second, again = hashes(*doubled(levels), doubled(levels)[0])
        assert first != second and first == again
    assert len(set(hashes("a", "aa", "aaa", "x" * 1_200_000, "x" * 1_200_001))) == 5


def test_order_and_place_of_words_count():
    a, b = hashes("storm", "flood")
    windows = wordscan.hash_windows(np.array([a, b, a, a, b], np.uint64), 2).tolist()
    assert windows[0] == windows[3] and len(set(windows)) == 3


def test_operators_keep_texts_of_such_words_apart(spark):
    word, other = doubled(10)
    docs = spark.createDataFrame([(1, " ".join([word] * 30)), (2, " ".join([other] * 30))], "doc_id long, text string")
    assert [r["component_id"] for r in near_duplicate_groups(docs).orderBy("doc_id").collect()] == [1, 2]
    removed = {r["doc_id"]: r["n_removed"] for r in remove_repeats(docs).collect()}
    assert removed == {1: 29, 2: 29}  # each repeats itself, one word on
