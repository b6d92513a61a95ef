"""Topics of terms that share headlines, against plain sets. All headlines are made up for the test."""

import datetime as dt
import itertools
import random

import pytest

from termtrends.operators.groups import group_terms
from termtrends.operators.phrases import term_sequences
from termtrends.plans import queries
from termtrends.plans.pipeline import articles_of

ARTICLES = "publication string, url string, headline string, publication_date date, author string, news_desk string"
TERMS = "publication string, headline_term string"


def plain_topics(held, terms, percent):
    """Topic and its number of articles for each (outlet, term); ``held`` maps articles to outlet and terms."""
    having = {t: {a for a, (outlet, words) in held.items() if outlet == t[0] and t[1] in words} for t in terms}
    topic = {t: t[1] for t in terms}
    links = [(s, t) for s, t in itertools.combinations(terms, 2) if s[0] == t[0] and having[s] & having[t]
             and 100 * len(having[s] & having[t]) >= percent * len(having[s] | having[t])]
    for _ in terms:
        for s, t in links:
            topic[s] = topic[t] = min(topic[s], topic[t])
    return {t: (topic[t], len(set().union(*(having[s] for s in terms if s[0] == t[0] and topic[s] == topic[t])))) for t in terms}


@pytest.mark.parametrize("percent", [1, 10, 25, 100])
def test_topics_equal_plain_sets(spark, percent):
    rng = random.Random(percent)
    words = [f"{a}{b}" for a in "abcdef" for b in "xyz"]
    rows, held = [], {}
    for i in range(300):
        outlet, near = rng.choice("AB"), rng.randrange(len(words) - 2)
        chosen = [rng.choice(words[near : near + 3]) for _ in range(rng.randrange(1, 4))]
        rows.append((outlet, str(i), " ".join([*chosen, chosen[0].upper(), "other", "7th"]), dt.date(2024, 6, 1), "", ""))
        held[i] = outlet, set(chosen)
    rows += [(None, "n", "ax ay", None, "", ""), ("A", None, "ax", None, "", "")]
    held[300] = "A", {"ax"}
    terms = [(outlet, w) for outlet in "AB" for w in words[:-1]] + [("A", "absent")]
    got = group_terms(spark.createDataFrame(rows, ARTICLES), spark.createDataFrame(terms + terms[:2], TERMS), percent).collect()
    assert len(got) == len(terms)
    assert {(r["publication"], r["headline_term"]): (r["topic"], r["articles"]) for r in got} == plain_topics(held, terms, percent)


def test_no_terms_and_no_threshold(spark):
    articles = spark.createDataFrame([("A", "u", "one two", None, "", "")], ARTICLES)
    assert group_terms(articles, spark.createDataFrame([], TERMS)).count() == 0
    with pytest.raises(ValueError):
        group_terms(articles, spark.createDataFrame([], TERMS), 0)


def test_topics_of_growing_terms(spark, small_root):
    start, end = dt.date(2024, 6, 1), dt.date(2024, 12, 1)
    got = queries.topic_groups(spark, small_root).collect()
    growing = queries.significant_trends(spark, small_root).where("coef_time > 0").collect()
    terms = [(r["publication"], r["headline_term"]) for r in growing]
    staged = articles_of(queries._wire_articles(spark, small_root)).where(f"publication_date BETWEEN '{start}' AND '{end}'")
    held = {i: (r["publication"], set(r["terms"])) for i, r in enumerate(term_sequences(staged).collect())}
    assert {(r["publication"], r["headline_term"]): (r["topic"], r["articles"]) for r in got} == plain_topics(held, terms, 10) != {}
