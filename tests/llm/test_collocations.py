"""Collocations against plain counting. All texts here are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from termtrends.llm.collocations import collocations, frequent_phrases


def plain(rows, max_words, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        around = defaultdict(int)
        for p in phrases:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i : i + n]] = max(around[p[i : i + n]], f[p])
        scored = []
        for p in phrases:
            a = f[p]
            if p in around and 100 * around[p] >= 50 * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, i, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("max_words, least, top", [(2, 2, 2000), (3, 4, 2000), (4, 3, 15)])
def test_collocations_equal_plain_counts(spark, max_words, least, top):
    rng = random.Random(max_words)
    words = ["The", "of", "ÀB", "new york", "x;y", "san\tjuan", "a.", "b\n"] + [f"w{i}" for i in range(12)]
    texts = [(" ".join(rng.choice(words) for _ in range(rng.randrange(40))), rng.choice(["en", "en", "en", None, "und", "fr"])) for _ in range(150)]
    texts += [(None, "en"), ("", None), (" ,. ", "de"), ("one two", "xx")] + [("new york city", "en")] * 30
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(5)
    got = collocations(docs, max_words=max_words, min_count=least, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(texts, max_words, least, top)


def test_scores_are_exact_beyond_64_bits(spark):
    row = spark.sql(
        "SELECT (1000000 * CAST(a AS DECIMAL(20, 0)) * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"
        " FROM VALUES (90000000001L, 90000000003L, 900000000007L) AS t(a, l, r)"
    ).first()
    assert row[0] == 10**6 * 90000000001**2 // (90000000003 * 900000000007)


def test_sorting_abandons_rare_partitions():
    rng = np.random.default_rng(1)
    codes = rng.integers(1, 5, (3, 4000))
    codes[1:, rng.random(4000) < 0.2] = 0
    codes[2, rng.random(4000) < 0.2] = 0
    times = rng.integers(1, 9, 4000)
    expected = Counter()
    for a, b, c, n in zip(*codes.tolist(), times.tolist()):
        expected[(a,) if not b else (a, b)] += n
        if b and c:
            expected[(a, b, c)] += n
    pointer, words, total = frequent_phrases(codes, times, 300)
    got = {tuple(codes[:w, p].tolist()): t for p, w, t in zip(pointer.tolist(), words.tolist(), total.tolist())}
    assert len(got) == len(pointer) and got == {p: n for p, n in expected.items() if n >= 300}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
