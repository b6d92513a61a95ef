"""Frequent phrases and their trends against plain counting. All headlines are made up for the test."""

import datetime as dt
import random
import re
from collections import Counter

import pytest

from termtrends.operators import model, phrases
from termtrends.operators.phrases import frequent_phrases
from termtrends.plans.reports import phrase_trends

START, END = dt.date(2024, 6, 1), dt.date(2024, 6, 20)
STOP = {"the", "of"}


def made_up_headlines():
    rng = random.Random(4)
    words = ["The", "of", "Storm", "Café", "new", "York’s", "Covid19", "-", "", "rain"]
    rows = []
    for i in range(400):
        day = None if i % 40 == 0 else START + dt.timedelta(rng.randrange(-3, 22))
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(1, 9)))
        rows.append((rng.choice("AB"), str(i), text + (" Mayor of the New Town Resigns" if rng.random() < 0.3 else ""), day, "", ""))
    return rows


def terms_of(headline):
    for token in headline.split(" "):
        if re.search("[0-9]", token):
            yield None
        elif term := re.sub("[^A-Za-z0-9]", "", token.replace("’s", "")).lower():
            yield term


def plain_counts(rows):
    found = Counter()
    for outlet, _, headline, day, *_ in rows:
        terms = list(terms_of(headline))
        for i in range(len(terms)):
            for j in range(i + 2, len(terms) + 1):
                part = terms[i:j]
                if None not in part and part[0] not in STOP and part[-1] not in STOP:
                    found[outlet, " ".join(part), day] += 1
    return found


@pytest.mark.parametrize("least", [3, 20])
def test_phrases_equal_a_full_count(spark, least):
    rows = made_up_headlines()
    articles = spark.createDataFrame(rows, "publication string, url string, headline string, publication_date date, author string, news_desk string")
    stop = spark.createDataFrame([(w,) for w in STOP], "stop_word string")
    counts = plain_counts(rows)
    totals = Counter()
    for (outlet, phrase, _), n in counts.items():
        totals[outlet, phrase] += n
    got = frequent_phrases(articles, stop, least).collect()
    assert {(r["publication"], r["phrase"], r["publication_date"]): r["frequency"] for r in got} == {k: n for k, n in counts.items() if totals[k[:2]] >= least}
    if least == 3:
        return
    assert any(r["phrase"] == "mayor of the new town resigns" for r in got)

    trials = Counter()
    for outlet, _, headline, day, *_ in rows:
        for token in headline.split(" "):
            trials[outlet, day] += not re.search("[0-9]", token)
    days = {k: n for k, n in trials.items() if k[1] and START <= k[1] <= END}
    inputs = [(o, p, (d - START).days, counts[o, p, d], n - counts[o, p, d]) for (o, p), size in totals.items() if size >= least for (q, d), n in days.items() if q == o]
    fits = model.fit_trends(spark.createDataFrame(inputs, "publication string, headline_term string, cum_time_elapsed int, successes long, failures long"))
    expected = {(r[0], r[1]): (totals[r[0], r[1]], r["coef_time"]) for r in fits.where("fit_status = 'ok' AND rse_time < 1000").collect()}
    found = phrase_trends(articles, stop, START, END, least, max_rse=1000).collect()
    assert {(r["publication"], r["phrase"]): (r["frequency"], pytest.approx(r["coef_time"])) for r in found} == expected != {}


def test_no_phrases(spark):
    articles = spark.createDataFrame([("A", "u", "one two", START, "", "")], "publication string, url string, headline string, publication_date date, author string, news_desk string")
    stop = spark.createDataFrame([], "stop_word string")
    assert frequent_phrases(articles, stop, 2).count() == phrase_trends(articles.limit(0), stop, START, END).count() == 0


def test_runs_travel_without_their_headline(spark, monkeypatch):
    stored, cut = [], phrases.cut_lineage
    monkeypatch.setattr(phrases, "cut_lineage", lambda df: stored.append(set(df.columns)) or cut(df))
    articles = spark.createDataFrame([("A", "u", "storm nears city", START, "", "")] * 2, "publication string, url string, headline string, publication_date date, author string, news_desk string")
    assert frequent_phrases(articles, spark.createDataFrame([], "stop_word string"), 2).count() == 3
    assert stored and not any({"place", "terms"} <= columns for columns in stored)
