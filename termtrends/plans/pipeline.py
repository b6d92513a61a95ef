"""The term-trend pipeline from raw article versions to binomial trials.

raw versions -> latest version per URL -> staged articles -> tokens -> clean terms
-> daily term counts (stop words flagged) -> daily and term totals -> trials.

Each step is a pure DataFrame function; this module only chains them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termtrends.operators.articles import present_articles, staged_versions
from termtrends.operators.counts import daily_term_counts, daily_totals, term_totals, term_trials
from termtrends.operators.terms import clean_terms
from termtrends.sources.stopwords import stop_words
from termtrends.sources.tables import read_table


def articles_of(raw_articles: DataFrame) -> DataFrame:
    """Staged articles without ids (day grain, 'Unknown' filled): the counting path."""
    return present_articles(staged_versions(raw_articles))


def counts_of(raw_articles: DataFrame, stop: DataFrame) -> DataFrame:
    return daily_term_counts(clean_terms(articles_of(raw_articles)), stop)


@dataclass
class Marts:
    """The three count marts and the trials view over them.

    ``stored`` marts are tables: trials join the stored daily totals. Otherwise the
    totals are derived from the counts in the same pipeline.
    """

    counts: DataFrame
    totals_by_day: DataFrame
    totals_by_term: DataFrame
    stored: bool = False

    @classmethod
    def of(cls, counts: DataFrame) -> "Marts":
        return cls(counts, daily_totals(counts), term_totals(counts))

    @property
    def trials(self) -> DataFrame:
        return term_trials(self.counts, self.totals_by_day if self.stored else None)


@dataclass
class Sources:
    """The input tables under one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def raw_articles(self) -> DataFrame:
        return self.table("loaded_articles")

    @property
    def stop_words(self) -> DataFrame:
        return stop_words(self.table("stop_list"))

    @property
    def runs(self) -> DataFrame:
        return self.table("model_runs")

    @property
    def outputs(self) -> DataFrame:
        return self.table("model_outputs")

    @property
    def requests(self) -> DataFrame:
        return self.table("window_requests")

    @property
    def archive_docs(self) -> DataFrame:
        return self.table("archive_docs")

    def counts(self) -> DataFrame:
        return counts_of(self.raw_articles, self.stop_words)

    def marts(self) -> Marts:
        return Marts.of(self.counts())

    def trials(self) -> DataFrame:
        return self.marts().trials
