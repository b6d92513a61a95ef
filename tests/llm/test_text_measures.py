"""Quality ledger, token counts, licenses and language identification.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import regex

import corpus_pipeline
from termtrends.llm.language import identify_language, keep_identified, train_language_model
from termtrends.llm.licenses import TEMPLATES, align, scan_licenses
from termtrends.llm.quality import POLICIES, RULES, ablation, passes, policy_mask, quality_ledger
from termtrends.llm.token_counts import TokenCounter, count_tokens, load_vocabulary
from pyspark.sql import functions as F


def measured(text):
    text = text or ""
    words, seen, repeated_lines = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def test_ledger_measures_and_policies(spark):
    rng = random.Random(0)
    parts = ["a b c d e f g h ", "a", "é", " ", "\n", "#", "\r", "\n\n", "x\n"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(90))) for _ in range(200))]
    ledger = quality_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    assert {r["doc_id"]: tuple(r["measures"])[:5] for r in ledger.collect()} == {i: measured(t) for i, t in enumerate(texts)}
    for policy in POLICIES.values():
        rejected = {r["doc_id"]: r["failures"] & policy_mask(policy) for r in ledger.collect()}
        kept = ledger.where(passes(F.col("failures"), policy))
        assert {r["doc_id"] for r in kept.collect()} == {i for i, bits in rejected.items() if not bits}
        for row in ablation(ledger, policy).collect():
            bit = 1 << list(RULES).index(row["rule"])
            assert row["failing"] == sum(bool(b & bit) for b in rejected.values())
            assert row["failing_alone"] == sum(b == bit for b in rejected.values())


def test_token_counts_equal_greedy_matching(spark):
    rng = random.Random(1)
    tokens = {bytes([b]) for b in range(256)} | {"".join(rng.choice("abc") for _ in range(rng.randint(2, 6))).encode() for _ in range(60)}
    last = {bytes([b]) for b in range(256)} | {"".join(rng.choice("abc") for _ in range(rng.randint(2, 6))).encode() for _ in range(60)}

    def greedy(raw, tokens, last):
        count = at = 0
        while at < len(raw):
            at = next(end for end in range(len(raw), at, -1) if raw[at:end] in (last if end == len(raw) else tokens))
            count += 1
        return count

    for counter, ends in (TokenCounter(tokens), tokens), (TokenCounter(tokens, last), last):
        for _ in range(3000):
            word = "".join(rng.choice("abcé") for _ in range(rng.randint(1, 25)))
            assert counter[word] == greedy(word.encode(), tokens, ends)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens, last, pattern = load_vocabulary(path)
    assert b"ation" in last and len(last) == 34_483 and len(tokens) == 49_406 - 34_483
    texts = [None, "", "It's 42 Café—NAÏVE words\n" * 9, "thermonuclear kalomitu overwordsmith xqthe"]
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    found = [regex.findall(pattern, (t or "").lower()) for t in texts]
    assert [(r["n_words"], r["n_tokens"]) for r in rows] == [(len(w), sum(greedy(x.encode(), tokens, last) for x in w)) for w in found]


def test_alignment_and_notices(spark):
    assert align(list("abcde"), list("xabycdze")) == [(0, 1), (1, 2), (2, 4), (3, 5), (4, 7)]
    assert align(list("aab"), list("aabb")) == []
    filler = "and so the story goes on " * 40
    texts = [
        filler + "Released under the MIT License. " + filler,
        "Licensed under CC BY-NC 4.0.",
        filler + "licensed under the GNU General Public License, version 3\n" + filler + "Licensed under the Apache License, version 2.0",
        filler,
        None,
    ]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[x["license"] for x in r["licenses"]] for r in rows] == [["MIT"], ["CC-BY-NC-4.0"], ["Apache-2.0", "GPL-3.0"], [], []]
    assert rows[0]["licenses"][0]["start"] == 240 and rows[0]["licenses"][0]["words"] == 5


def test_coverage_equals_an_alignment_at_every_word(spark):
    rng = random.Random(11)
    template = "the grant holds for all who keep the notice and name the source".split()
    texts = []
    for _ in range(300):
        words = [rng.choice([*template, "other", "word"]) for _ in range(rng.randrange(12))]
        copy = [w for w in template if rng.random() < 0.95 for w in ([w, "extra"] if rng.random() < 0.1 else [w])]
        texts.append(words + copy + words[::-1])
    rows = scan_licenses(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), templates={"Grant": (" ".join(template),)})
    got = {r["doc_id"]: r["licenses"][0]["coverage"] if r["licenses"] else 0 for r in rows.collect()}
    size = len(template)
    best = [max(len(align(template, t[i : i + 2 * size])) / size for i, w in enumerate(t) if w in template) for t in texts]
    assert got == {i: b if b >= 0.85 else 0 for i, b in enumerate(best)} and 50 < sum(b >= 0.85 for b in best) < 300


def test_neighbouring_licenses_are_told_apart(spark):
    gnu, commons = "licensed under the GNU {}General Public License, version {}", "Licensed under CC BY{} 4.0"
    cases = {
        gnu.format("", 2): ["GPL-2.0"],
        gnu.format("", 3): ["GPL-3.0"],
        gnu.format("", 1): [],
        gnu.format("Lesser ", "2.1"): ["LGPL-2.1"],
        gnu.format("Lesser ", 3): ["LGPL-3.0"],
        gnu.format("Affero ", 3): ["AGPL-3.0"],
        commons.format(""): ["CC-BY-4.0"],
        commons.format("-SA"): ["CC-BY-SA-4.0"],
        commons.format("-NC"): ["CC-BY-NC-4.0"],
        "the 2 nd " + commons.format("-NC"): ["CC-BY-NC-4.0"],
        commons.format("-NC-SA"): ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY 3.0": ["CC-BY-3.0"],
        "Licensed under CC BY 2.0": [],
        "Photo: Ann Example, CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": ["GPL-2.0"],
        "SPDX-License-Identifier: EUPL-1.2": [],
        "Licensed under the Educational Community License, Version 2.0": [],
        "Licensed under the Apache License, Version 2.0, in 2 of 20 files": ["Apache-2.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software": ["LGPL-3.0"],
        **{text: [name] for name, texts in TEMPLATES.items() for text in (f"SPDX-License-Identifier: {name}", *texts)},
    }
    rows = scan_licenses(spark.createDataFrame([(t,) for t in cases], "text string")).collect()
    assert {r["text"]: [x["license"] for x in r["licenses"]] for r in rows} == cases


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "ver"], "cc": ["ção", "lh", "es", "os"]}

    def text(lang, words):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))

    known = [(i, text(lang, rng.randint(1, 60)), lang) for i, lang in enumerate(list(syllables) * 60)]
    model = train_language_model(spark.createDataFrame(known + [(999, "12", "aa"), (998, None, "bb")], "doc_id long, text string, lang string"), steps=80)
    unseen = [(i, text(lang, 40), lang) for i, lang in enumerate(list(syllables) * 20)] + [(900, None, "aa"), (901, " 12 ?", "aa"), (902, "ka" * 40_000, "aa")]
    frame = spark.createDataFrame(unseen, "doc_id long, text string, lang string")
    rows = identify_language(frame, model).collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    right = [r["lang"] == r["lang_pred"] for r in rows if r["doc_id"] not in (900, 901)]
    assert sum(right) >= 0.95 * len(right)
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {900, 901}
    assert keep_identified(frame, model).columns == frame.columns and keep_identified(frame, model).count() == len(unseen) - 2
    assert train_language_model(frame.limit(0)) is None
    assert {r["lang_pred"] for r in identify_language(frame, None).collect()} == {"und"}
    unlabelled = frame.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identified_language(spark, unlabelled, "")
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in unseen} - {900, 901}


def test_pipeline_labels_texts_with_their_language(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "ver"]}

    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(40))

    # Made-up texts of two made-up languages; one label is missing, one is wrong.
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    rows += [(900, text("bb"), None), (901, text("aa"), "bb"), (902, "12 ?", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {r[0]: r[2] for r in rows[:80]} | {900: "bb", 901: "aa"}
