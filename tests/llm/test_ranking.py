"""Ranked search against a score of every document. All texts here are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from termtrends.llm import ranking
from termtrends.llm.ranking import rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, k):
    counts = [(key, Counter(terms_of(text))) for key, text in docs]
    held = Counter(t for _, c in counts for t in c)
    n_docs = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    out = []
    for name, text in queries:
        scores = []
        for key, c in counts:
            m = 75 + 25 * c.total() * n_docs // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in terms_of(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, key))
        out += [(name, i, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("query_chars, postings", [(1 << 20, 1 << 20), (60, 500)])
def test_best_documents_equal_full_scoring(spark, monkeypatch, query_chars, postings):
    monkeypatch.setattr(ranking, "QUERY_CHARS", query_chars)
    monkeypatch.setattr(ranking, "INDEX_POSTINGS", postings)
    rng = random.Random(3)
    words = ["the", "Of", "ñandú", "x1"] + [f"w{i}" for i in range(200)]
    chosen = [min(int(rng.expovariate(0.03)), 203) for _ in range(20_000)]
    texts = [(i, "; ".join(words[rng.choice(chosen)] for _ in range(rng.randrange(60)))) for i in range(400)]
    texts += [(900, None), (901, ""), (902, " .,"), (903, texts[7][1]), (904, texts[7][1])]
    queries = [(i, " ".join(words[rng.choice(chosen)] for _ in range(rng.randrange(1, 25)))) for i in range(30)]
    queries += [(50, None), (51, "unknown"), (52, "the THE the")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    got = rank_documents(docs, asked, k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == ranked(texts, queries, 7)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(ranking, "_PIECE_BYTES", 5)
    text = "Storm, x ÀB  storm-longerthanapiece 12" * 3
    assert ranking.count_terms(text.encode()) == Counter(t.encode() for t in terms_of(text))


def test_blocks_are_skipped_and_nothing_is_lost():
    rng = random.Random(5)
    counts = [Counter({b"a": 1, b"b": 1})]
    queries = ranking.Queries(counts, {b"a": 0, b"b": 1})
    shares = [[rng.randrange(1, 1000), rng.randrange(1, 10)] for _ in range(5000)]
    np = ranking.np
    index = ranking.Index(np.arange(5000), np.full(5000, 2), np.tile([0, 1], 5000), np.array(shares).ravel(), queries)
    opened, better = [], index._better
    index._better = lambda docs, *rest: opened.append(len(docs)) or better(docs, *rest)
    none = np.zeros(0, np.int64)
    scores, keys = index.search(0, (none, none), 10)
    assert sorted(zip((-scores).tolist(), keys.tolist())) == sorted((-sum(s), i) for i, s in enumerate(shares))[:10]
    assert sum(opened) < 5000


def test_empty_tables_and_taken_names(spark):
    docs = spark.createDataFrame([(None, "storm", 1, 2), (3, "storm", 1, 2)], "doc_id long, text string, rank int, score long")
    asked = spark.createDataFrame([("q", "Storm")], "item_id string, text string")
    rows = [tuple(r) for r in rank_documents(docs, asked).orderBy("rank").collect()]
    assert [(r[0], r[1], r[2]) for r in rows] == [("q", 1, None), ("q", 2, 3)]
    assert rank_documents(docs.limit(0), asked).count() == rank_documents(docs, asked.limit(0)).count() == 0
