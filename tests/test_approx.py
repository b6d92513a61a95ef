"""Approximate statistics stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from termtrends.operators import approx, counts, terms
from termtrends.plans.pipeline import Sources, articles_of


def _terms(spark, root):
    return terms.clean_terms(articles_of(Sources(spark, root).raw_articles))


def test_vocabulary_size_within_bounds(spark, small_root):
    t = _terms(spark, small_root)
    exact = t.where("publication_date IS NOT NULL").groupBy("publication", "publication_date").agg(
        F.countDistinct(F.nullif(F.col("headline_term"), F.lit(""))).alias("exact"))
    joined = approx.approx_vocabulary_size(t).join(exact, ["publication", "publication_date"], "full")
    bad = joined.where(
        F.col("exact").isNull() | F.col("distinct_terms").isNull()
        | ((F.col("exact") <= 100) & (F.abs(F.col("distinct_terms") - F.col("exact")) > 2))
        | ((F.col("exact") > 100) & (F.abs(F.col("distinct_terms") - F.col("exact")) > F.greatest(F.lit(1.0), 0.05 * F.col("exact"))))
    )
    assert bad.count() == 0


def test_term_totals_never_under_and_rarely_over(spark, small_root):
    t = _terms(spark, small_root)
    exact = t.groupBy("publication", "headline_term").agg(F.count(F.lit(1)).alias("exact"))
    n = t.groupBy("publication").agg(F.count(F.lit(1)).alias("n"))
    est = approx.approx_term_totals(t)
    joined = est.join(exact, ["publication", "headline_term"], "full").join(n, "publication")
    assert joined.where(F.col("exact").isNull() | F.col("estimated_frequency").isNull()).count() == 0
    assert joined.where(F.col("estimated_frequency") < F.col("exact")).count() == 0
    over = joined.where(F.col("estimated_frequency") > F.col("exact") + 0.001 * F.col("n")).count()
    assert over <= 0.01 * joined.count()


def test_popular_topics_within_bounds(spark, small_root):
    src = Sources(spark, small_root)
    t = _terms(spark, small_root)
    start, end, n = "2024-01-01", "2024-12-31", 10
    flagged = counts.flag_stop_words(t.withColumn("frequency", F.lit(1)), src.stop_words)
    got = approx.approx_popular_topics(flagged, start, end, n)
    exact = counts.popular_topics(src.counts(), start, end, 10**9)
    f = {(r["publication"], r["headline_term"]): r["frequency"] for r in exact.collect()}
    total = {}
    for (p, _), v in f.items():
        total[p] = total.get(p, 0) + v
    nth = {}
    for r in exact.where(F.col("popularity_rank") == n).collect():
        nth[r["publication"]] = r["frequency"]
    returned = {}
    for r in got.collect():
        p, term = r["publication"], r["headline_term"]
        e = 0.001 * total[p]
        assert abs(r["estimated_frequency"] - f[(p, term)]) <= e
        assert f[(p, term)] >= nth.get(p, 0) - 2 * e
        returned.setdefault(p, set()).add(term)
    for (p, term), v in f.items():
        if v > nth.get(p, 0) + 2 * 0.001 * total[p]:
            assert term in returned.get(p, set())
    assert all(len(v) <= n for v in returned.values())


def test_popular_topics_bounds_hold_with_few_counters(spark, small_root):
    src = Sources(spark, small_root)
    t = _terms(spark, small_root)
    flagged = counts.flag_stop_words(t.withColumn("frequency", F.lit(1)), src.stop_words)
    eps, n = 0.05, 3
    got = approx.approx_popular_topics(flagged.repartition(7), "2024-01-01", "2024-12-31", n, epsilon=eps).collect()
    exact = counts.popular_topics(src.counts(), "2024-01-01", "2024-12-31", 10**9).collect()
    f = {(r["publication"], r["headline_term"]): r["frequency"] for r in exact}
    total, nth = {}, {}
    for r in exact:
        total[r["publication"]] = total.get(r["publication"], 0) + r["frequency"]
        if r["popularity_rank"] == n:
            nth[r["publication"]] = r["frequency"]
    returned = {}
    for r in got:
        p = r["publication"]
        assert 0 <= f[(p, r["headline_term"])] - r["estimated_frequency"] <= eps * total[p]
        assert f[(p, r["headline_term"])] >= nth[p] - 2 * eps * total[p]
        returned.setdefault(p, []).append(r)
    for (p, term), v in f.items():
        if v > nth[p] + 2 * eps * total[p]:
            assert term in {r["headline_term"] for r in returned[p]}
    for rs in returned.values():
        ranks = sorted(rs, key=lambda r: r["popularity_rank"])
        assert [r["popularity_rank"] for r in ranks] == list(range(1, len(ranks) + 1))
        assert all(a["estimated_frequency"] >= b["estimated_frequency"] for a, b in zip(ranks, ranks[1:]))


def test_summary_reduction_keeps_k_counters():
    import pandas as pd

    summary = pd.DataFrame({"publication": ["P"] * 5 + ["Q"], "headline_term": list("abcdef"), "count": [9, 7, 7, 3, 1, 4]})
    reduced = approx._reduce_summary(summary, 2)
    got = {(r.publication, r.headline_term): r.count for r in reduced.itertuples()}
    assert got == {("P", "a"): 2, ("Q", "f"): 4}


def test_vocabulary_size_keeps_days_with_only_the_empty_term(spark):
    import datetime as dt

    t = spark.createDataFrame(
        [("P", dt.date(2024, 7, 1), ""), ("P", dt.date(2024, 7, 2), "a"), ("P", dt.date(2024, 7, 2), ""), ("P", None, "b")],
        "publication string, publication_date date, headline_term string",
    )
    got = {r["publication_date"]: r["distinct_terms"] for r in approx.approx_vocabulary_size(t).collect()}
    assert got == {dt.date(2024, 7, 1): 0, dt.date(2024, 7, 2): 1}
