"""Removal of repeated strings against a search at every byte. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from termtrends.llm import repeats
from termtrends.llm.repeats import remove_repeated_bytes


def plain(texts, size):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + size] for r in raw for i in range(len(r) - size + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - size + 1):
            if seen[r[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        runs = [i for i in range(len(r)) if gone[i] and not (i and gone[i - 1])]
        out.append((len(r), sum(gone), len(runs), bytes(b for b, g in zip(r, gone) if not g)))
    return out


def made_up_texts(size):
    rng = random.Random(size)
    letters = "abc ñ\n"
    sources = ["".join(rng.choice(letters) for _ in range(3 * size)) for _ in range(5)]
    texts = [None, "", "x" * (size - 1), "a" * (3 * size), "ab" * size, sources[0], sources[0]]
    for _ in range(50):
        text = ""
        for _ in range(rng.randrange(1, 5)):
            source, at = rng.choice(sources), rng.randrange(2 * size)
            text += source[at : at + rng.randrange(2 * size)] + "".join(rng.choice(letters) for _ in range(rng.randrange(size)))
        texts.append(text)
    return texts


@pytest.mark.parametrize("size", [96, 101, 400])
def test_kept_bytes_equal_a_search_at_every_byte(spark, size):
    texts = made_up_texts(size)
    if size == 101:  # a text of several pieces, with a copy across the border of two
        long = "".join(random.Random(2).choice("abcdefgh") for _ in range(2 * repeats._PIECE))
        texts += [long, long[repeats._PIECE - 150 :][:300]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs, min_bytes=size).collect()}
    assert len(got) == len(texts)
    for i, expected in enumerate(plain(texts, size)):
        row = got[i]
        assert (row["n_bytes"], row["n_removed"], len(row["spans"]), bytes(row["kept"])) == expected, i


def test_repeated_rows_null_ids_taken_names_and_empty_tables(spark):
    text = "".join(random.Random(1).choice("abcdef") for _ in range(500))
    frame = spark.createDataFrame([(1, text, 7), (1, text, 7), (None, text[:100], 8)], "doc_id long, text string, kept int")
    rows = remove_repeated_bytes(frame)
    assert rows.columns == ["doc_id", "text", "kept", "_kept", "n_bytes", "n_removed", "spans"]
    assert sorted((r["kept"], r["n_removed"]) for r in rows.collect()) == [(7, 500), (7, 500), (8, 0)]
    assert remove_repeated_bytes(frame.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark):
    """The search for windows and the final cut join the same rows by the same key."""
    rng = random.Random(3)
    shared = "".join(rng.choice("abcdef") for _ in range(900))
    texts = [shared[rng.randrange(300) :] + "".join(rng.choice("abcdef") for _ in range(300)) for _ in range(20)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("ReusedExchange") == 1
