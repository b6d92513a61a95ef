"""Repeated passages, near duplicates and benchmark text against plain Python versions.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from termtrends.llm import decontamination
from termtrends.llm.decontamination import drop_contaminated, find_benchmark_text
from termtrends.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from termtrends.llm.substrings import remove_repeats

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = r"[^\x20\x09-\x0D]+"


def docs(spark, texts, first=0):
    rows = [(i, t, "en", None, None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def without_repeats(texts, size):
    seen, out = set(), []
    for text in texts:
        words, gone = re.findall(WORD, text or ""), set()
        for at in range(len(words) - size + 1):
            passage = tuple(words[at : at + size])
            if passage in seen:
                gone.update(range(at, at + size))
            seen.add(passage)
        out.append((len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    return out


@pytest.mark.parametrize("size", [5, 8, 20])
def test_removed_words_are_those_of_earlier_passages(spark, size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(3 if size < 20 else 50)]
    sources = [[rng.choice(vocabulary) for _ in range(120)] for _ in range(6)]
    texts = [None, "", " \n", "x" * 50_000]
    for _ in range(60):
        parts = [rng.choice(sources)[rng.randrange(60) :][: rng.randrange(60)] for _ in range(3)]
        texts.append("\n".join(" ".join(p) for p in parts))
    got = {r["doc_id"]: r for r in remove_repeats(docs(spark, texts), min_words=size).collect()}
    for i, (words, removed, kept) in enumerate(without_repeats(texts, size)):
        row = got[i]
        assert (row["n_words"], row["n_removed"], re.findall(WORD, row["text"] or "")) == (words, removed, kept)
        assert removed or row["text"] == texts[i]
        assert sum(f["words"] for f in row["factors"]) >= removed


def test_repeated_rows_taken_names_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame([(1, passage, 7), (1, passage, 7), (2, passage, 8), (None, None, 9)], "doc_id long, text string, n_words long")
    result = remove_repeats(frame)
    assert result.columns == ["doc_id", "text", "n_words", "_n_words", "n_removed", "factors"]
    assert sorted((r["doc_id"] or 0, r["text"], r["n_words"]) for r in result.collect() if r["text"] is not None) == [(1, passage, 7), (1, passage, 7), (2, "", 8)]
    empty = spark.createDataFrame([], DOCS)
    assert remove_repeats(empty).count() == near_duplicate_groups(empty).count() == drop_near_duplicates(empty).count() == 0


def near_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(WORD, lower(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        before = list(least)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if before == least:
            break
    return [(len(s), g) for s, g in zip(sets, least)]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    sources = [[f"w{rng.randrange(300)}" for _ in range(size)] for size in (3, 8, 40, 150, 150)]
    texts = [None, "", "Short Text", "short text", " "]
    for _ in range(120):
        words = list(rng.choice(sources))
        for _ in range(rng.randrange(1 + len(words) // 20)):
            words[rng.randrange(len(words))] = f"z{rng.randrange(9)}"
        texts.append(" ".join(words))
    frame = docs(spark, texts)
    got = {r["doc_id"]: r for r in near_duplicate_groups(frame).collect()}
    expected = near_groups(texts)
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == expected
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in expected}


def test_pipeline_links_documents_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(13)]
    texts = [" ".join([*words, "one"]), " ".join([*words, "two"]), " ".join([*words[:11], "one"]), " ".join([*words[5:], "x y z"])]
    kept = corpus_pipeline.without_near_duplicates(spark, docs(spark, texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]  # 9 of 11 shingles are common to 0 and 1, 7 of 11 to 0 and 2


@pytest.mark.parametrize("window, block", [(3, 200_000), (13, 200_000), (3, 12), (13, 30)])
def test_benchmark_text_equals_window_search(spark, monkeypatch, window, block):
    for name, value in ("BLOCK_WORDS", block), ("PIECE_WORDS", block // 2), ("PACK_WORDS", 20 * block):
        monkeypatch.setattr(decontamination, name, value)
    rng = random.Random(window)
    words = ["ab", "CD", "ñu", "x1"]
    items = [(i, "-".join(rng.choice(words) for _ in range(rng.randrange(20)))) for i in range(9)] + [(3, "ab cd"), (99, None)]
    texts = [None, ""] + [" ".join(rng.choice(words) for _ in range(60)) + f" zz {rng.choice(items)[1]}q" for _ in range(60)]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for item, text in items:
        found = split(text)
        size = min(window, len(found))
        for at in range(len(found) - size + 1) if found else ():
            windows.setdefault(tuple(found[at : at + size]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = docs(spark, texts)
    got = {r["doc_id"]: r for r in find_benchmark_text(frame, benchmark, window=window).collect()}
    clean = set()
    for i, text in enumerate(texts):
        found, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if tuple(found[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(found[at : at + size])]
        bad = bool(hit) and 20 * len(hit) >= len(found)
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"], got[i]["contaminated"]) == (len(found), len(hit), sorted(names), bad)
        clean |= set() if bad else {i}
    assert {r["doc_id"] for r in drop_contaminated(frame, benchmark, window=window).collect()} == clean
    nothing = find_benchmark_text(frame, benchmark.limit(0)).agg({"n_hit": "sum"}).first()[0]
    assert nothing == 0 and Counter(type(r["spans"]) for r in got.values()) == {list: len(texts)}


def test_benchmark_of_any_size(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    benchmark = spark.createDataFrame([(1, passage), (2, "x")], "item_id long, text string").selectExpr(
        "item_id", "if(item_id = 2, repeat(text, 33000000), text) AS text"
    )
    row = find_benchmark_text(docs(spark, [f"so {passage} ends"]), benchmark).first()
    assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (15, 13, [1], True)
