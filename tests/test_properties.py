"""Randomised checks: term cleaning against a plain-Python statement of the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtrends.functions.text import clean_term, has_digit, split_tokens

ALPHABET = st.sampled_from(list("aBz09 ’'s-.,é—\tS") + ["’s", "  ", "\n"])
HEADLINES = st.lists(ALPHABET, min_size=1, max_size=30).map("".join)


def expected_terms(headline: str) -> list[str]:
    out = []
    for token in headline.split(" "):
        if re.search("[0-9]", token):
            continue
        out.append(re.sub("[^A-Za-z0-9]", "", token.replace("’s", "")).lower())
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(HEADLINES, min_size=1, max_size=20))
def test_cleaning_matches_the_rules(spark, headlines):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(headlines)], "id int, headline string")
    tokens = df.select("id", F.posexplode(split_tokens(F.col("headline"))).alias("pos", "token"))
    cleaned = tokens.where(~has_digit(F.col("token"))).select("id", "pos", clean_term(F.col("token")).alias("term"))
    got = {}
    for r in cleaned.orderBy("id", "pos").collect():
        got.setdefault(r["id"], []).append(r["term"])
    for i, h in enumerate(headlines):
        assert got.get(i, []) == expected_terms(h), h
