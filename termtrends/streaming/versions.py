"""The winning version of every article, kept in the state store of a stream.

A micro-batch then knows which stored versions it replaces without reading the stored ones.
URLs are dealt by hash into ``GROUPS`` groups, which are spread over the tasks. The state holds
the winners of a group together, so it is asked once for many arriving versions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from termtrends.functions.dates import from_micros, micros
from termtrends.operators.articles import RAW_COLUMNS
from termtrends.session import ship_package

#: What the state holds of a version; times are microseconds, ``home`` is the partition that the URL lives in.
VERSION = "headline string, author string, news_desk string, published long, loaded long, home int"
CHANGES = f"publication string, url string, {VERSION}, change int"
#: A stream keeps its state by group, so a checkpoint can only be read with the number it was written with.
GROUPS = 1 << 12
WINNERS = f"winners array<struct<publication: string, url: string, {VERSION.replace(' ', ': ').replace(',:', ',')}>>"
#: Values of ``change``.
REPLACED, ARRIVED, WINS = -1, 0, 1

_FIELDS = [field.split()[0] for field in VERSION.split(", ")]
_ARTICLE = ["publication", "url", *_FIELDS]
_Version = Row(*_FIELDS)
_Change = Row(*_ARTICLE, "change")


def _order(version: Row) -> tuple:
    """Sorts versions as ``version_rank`` does: the least one wins."""
    times = [(t is not None, -(t or 0)) for t in (version.published, version.loaded)]
    texts = [(t is None, t or "") for t in (version.headline, version.author, version.news_desk)]
    return *times, *texts


def _version_of(row: Row) -> Row:
    return _Version(*(row[name] for name in _FIELDS))


class WinningVersions(StatefulProcessor):
    """Passes every arriving version on; where the winner changes, the new and the old one follow."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._winners = handle.getValueState("winners", WINNERS)

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        self._winners.update(([tuple(w[name] for name in _ARTICLE) for w in initialState["winners"]],))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = self._winners.get()
        old = {(w[0], w[1]): _Version(*w[2:]) for w in (stored[0] if stored else ())}
        best, first = dict(old), dict(old)
        for row in rows:
            article, version = (row["publication"], row["url"]), _version_of(row)
            yield _Change(*article, *version, ARRIVED)
            if article not in best or _order(version) < _order(best[article]):
                best[article] = version
            if article not in old and (article not in first or (version.loaded or 0) < (first[article].loaded or 0)):
                first[article] = version
        changed = [article for article, version in best.items() if version is not old.get(article)]
        for article in changed:
            best[article] = _Version(*best[article][:-1], first[article].home)
            yield _Change(*article, *best[article], WINS)
            if article in old:
                yield _Change(*article, *old[article], REPLACED)
        if changed:
            self._winners.update(([(*article, *version) for article, version in best.items()],))


def _packed(versions: DataFrame, home) -> DataFrame:
    published, loaded = micros(F.col("publication_date")), micros(F.col("_etl_loaded_at_date"))
    return versions.select(
        "publication", "url", "headline", "author", "news_desk", published.alias("published"), loaded.alias("loaded"), home.alias("home")
    ).withColumn("group", F.pmod(F.xxhash64("publication", "url"), F.lit(GROUPS)).cast("int"))


def version_changes(arriving: DataFrame, home, stored: DataFrame | None) -> DataFrame:
    """The stream ``arriving`` with what it changes; see ``CHANGES``.

    ``home`` gives the partition of a URL from the row of its first load. A new stream starts
    from the winners in ``stored``, if any, which have a column ``_home``.
    """
    ship_package(arriving.sparkSession)
    winner = F.struct(*_ARTICLE)
    known = None
    if stored is not None:
        known = _packed(stored, F.col("_home")).groupBy("group").agg(F.collect_list(winner).alias("winners")).groupBy("group")
    keyed = _packed(arriving, home).groupBy("group")
    return keyed.transformWithState(WinningVersions(), CHANGES, "append", "none", known)


def versions_that(changes: DataFrame, change: int) -> DataFrame:
    """The article versions of one kind of change, with ``_home``."""
    times = {"publication_date": from_micros(F.col("published")), "_etl_loaded_at_date": from_micros(F.col("loaded"))}
    return changes.where(F.col("change") == change).withColumns(times).select(*RAW_COLUMNS, F.col("home").alias("_home"))
