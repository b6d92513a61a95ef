"""Merge newly landed archive versions into stored articles and count marts.

A newer version of a URL can move its terms to another day, even in an earlier
month, so a merge must retract the old version's terms as well as add the new ones.
The work is proportional to the load and the partitions it touches, not to the
history:

1. the load's raw rows are appended under their own ``_load`` partition;
2. the stored versions that the load replaces are found by a key-column scan, then read only
   from their home partitions (outlet slot and month of first load);
3. winning versions replace them, and only the partitions they live in are written anew;
4. the signed term counts of winners minus replaced versions are added to the partitions of the
   count marts that they touch.

All of it becomes visible in one step, so a merge that stops anywhere has changed nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termtrends import schemas
from termtrends.functions.dates import wall_clock_literal
from termtrends.operators.articles import (
    RAW_COLUMNS,
    drop_null_headlines,
    latest_with_first_load,
    present_articles,
    unpack_version,
    version_rank,
)
from termtrends.operators.counts import COUNT_KEYS, flag_stop_words
from termtrends.operators.terms import clean_terms
from termtrends.plans.warehouse import HOME_FIELD, MONTH_FIELD, RAW_WITH_LOAD, Warehouse, load_key
from termtrends.session import cut_lineage
from termtrends.sources import archives
from termtrends.sources.archives import select_periods

DAY_KEYS = ("publication", "publication_date")
TERM_KEYS = ("publication", "headline_term")
URL_KEYS = ("publication", "url")
ARTICLE_KEYS = ("publication", "url", "publication_date", "headline")
LOADED_AT = "_etl_loaded_at_date"
COUNTS_WITH_MONTH = T.StructType(schemas.DAILY_TERM_COUNTS.fields + [MONTH_FIELD])
HOMED_VERSIONS = T.StructType(schemas.RAW_ARTICLES.fields + [HOME_FIELD])


def _null_safe_condition(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Semi or anti join on null-safe key equality (null URLs form one group)."""
    return left.join(right, _null_safe_condition(left, right, keys), how)


def _null_safe_join_keep(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left join on null-safe key equality, keeping the right side's non-key columns."""
    extra = [right[c] for c in right.columns if c not in keys]
    return left.join(right, _null_safe_condition(left, right, keys), "left").select(left["*"], *extra)


def _values(df: DataFrame, partition: str) -> list[int]:
    """The partitions that rows belong to: at most one for each outlet slot and month, or bucket."""
    return [r[0] for r in df.select(partition).distinct().collect()]


def _stored_versions_of(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """Stored versions of ``keys``: a scan of the key columns finds the partitions to read in full.

    The scan compares hashes, which are short to shuffle; a chance match only adds a partition to read.
    """
    versions = warehouse.or_empty(warehouse.versions_with_home(), HOMED_VERSIONS)
    url = F.xxhash64(*URL_KEYS).alias("_url")
    homes = _values(versions.select(url, "_home").join(keys.select(url), "_url", "left_semi"), "_home")
    return _null_safe_join(versions.where(F.col("_home").isin(homes)), keys, URL_KEYS, "left_semi")


def _winners(warehouse: Warehouse, replaced: DataFrame, candidates: DataFrame) -> DataFrame:
    """The winning version of each URL among ``candidates``. A URL keeps its home; a new one gets that of its first load."""
    latest = latest_with_first_load(candidates.select(*RAW_COLUMNS))
    homes = replaced.select(*URL_KEYS, F.col("_home").alias("_old_home"))
    home = F.coalesce(F.col("_old_home"), warehouse.home_of(F.col("_first_load")))
    return _null_safe_join_keep(latest, homes, URL_KEYS).withColumn("_home", home).select(*RAW_COLUMNS, "_home")


def replace_versions(warehouse: Warehouse, replaced: DataFrame, winners: DataFrame) -> None:
    """Put winning versions in place of the replaced ones, in the partitions they live in."""
    homes = _values(replaced.select("_home").unionByName(winners.select("_home")), "_home")
    current = warehouse.or_empty(warehouse.versions_with_home(), HOMED_VERSIONS).where(F.col("_home").isin(homes))
    kept = _null_safe_join(current, replaced.select(*URL_KEYS), URL_KEYS, "left_anti")
    warehouse.write(kept.unionByName(winners), "versions", replace=homes)


def count_changes(new: DataFrame, old: DataFrame, stop: DataFrame) -> DataFrame:
    """Signed change of every (publication, day, term) count when ``new`` versions replace ``old``."""

    def signed(versions: DataFrame, sign: int) -> DataFrame:
        terms = clean_terms(present_articles(drop_null_headlines(versions.select(*RAW_COLUMNS))))
        return terms.withColumn("_sign", F.lit(sign))

    changes = signed(new, 1).unionByName(signed(old, -1))
    delta = changes.groupBy(*COUNT_KEYS).agg(F.sum("_sign").alias("frequency")).where(F.col("frequency") != 0)
    return flag_stop_words(delta, stop)


def merge_counts(warehouse: Warehouse, delta: DataFrame) -> None:
    """Add signed count changes to the three count marts; groups that fall to 0 go."""
    by_day = delta.groupBy(*DAY_KEYS).agg(F.sum("frequency").alias("total_frequency"))
    by_term = delta.groupBy(*TERM_KEYS).agg(F.sum("frequency").alias("total_frequency"))
    changes = [
        ("daily_term_counts", warehouse.raw_counts(), warehouse.with_month(delta), COUNT_KEYS, "frequency", "_month", ["stop_word"]),
        ("daily_totals", warehouse.raw_totals_by_day(), warehouse.with_month(by_day), DAY_KEYS, "total_frequency", "_month", []),
        ("term_totals", warehouse.raw_totals_by_term(), warehouse.with_term_bucket(by_term), TERM_KEYS, "total_frequency", "_bucket", []),
    ]
    for name, current, change, keys, measure, partition, carried in changes:
        touched = _values(change, partition)
        if current is not None:
            change = current.where(F.col(partition).isin(touched)).select(*change.columns).unionByName(change)
        total = F.sum(measure).cast("long").alias(measure)
        fresh = change.groupBy(*keys, partition).agg(*(F.max(c).alias(c) for c in carried), total).where(F.col(measure) > 0)
        warehouse.write(fresh, name, replace=touched)


def prepare(warehouse: Warehouse, key: str | None = None, marts: bool = True) -> None:
    """Make stored versions (and marts) hold every raw load, but for ``key``, which is to be merged.

    They are rebuilt only if they were never built or if loads were appended without being merged.
    """
    with warehouse.change() as state:
        stored = warehouse.raw_loads() - ({key} - (state.version_loads or set()))
        if state.version_loads is None and not stored and warehouse.base_root is None:
            state.version_loads = set()
        elif state.version_loads is None or stored - state.version_loads:
            warehouse.rebuild_versions()
        if marts and (state.count_loads is None or state.version_loads - state.count_loads):
            if state.version_loads or warehouse.base_root is not None:
                warehouse.rebuild_marts()
            else:
                state.count_loads = set()


def merge_rows(warehouse: Warehouse, new_rows: DataFrame, key: str, update_marts: bool = True) -> None:
    """Append raw article versions as load ``key`` and merge them into stored versions (and marts), once."""
    with warehouse.change() as state:
        prepare(warehouse, key, update_marts)
        if key in state.version_loads:
            return
        _merge_appended(warehouse, warehouse.append_raw(new_rows, key), key, update_marts)


def _merge_appended(warehouse: Warehouse, new_rows: DataFrame, key: str, update_marts: bool) -> None:
    """Merge load ``key``, whose rows the raw table holds, into stored versions (and marts).

    Stored versions bring their home along, so one aggregate finds both the winner and its home.
    """
    replaced = cut_lineage(_stored_versions_of(warehouse, new_rows.select(*URL_KEYS)))
    candidates = replaced.select(*RAW_COLUMNS, "_home").unionByName(new_rows.select(*RAW_COLUMNS), allowMissingColumns=True)
    best = candidates.groupBy(*URL_KEYS).agg(
        F.min(version_rank(candidates)).alias("v"), F.min(LOADED_AT).alias("_first_load"), F.max("_home").alias("_old_home")
    )
    home = F.coalesce("_old_home", warehouse.home_of(F.col("_first_load"))).alias("_home")
    _merge_winners(warehouse, replaced, cut_lineage(unpack_version(best, home)), key, update_marts)


def _merge_winners(warehouse: Warehouse, replaced: DataFrame, winners: DataFrame, key: str, update_marts: bool) -> None:
    """Merge load ``key``, whose winning and replaced versions are known, into stored versions (and marts)."""
    with warehouse.change() as state:
        replace_versions(warehouse, replaced, winners)
        state.version_loads |= {key}
        if update_marts:
            merge_counts(warehouse, cut_lineage(count_changes(winners, replaced, warehouse.stop_words())))
            state.count_loads |= {key}


def follow_versions(warehouse: Warehouse, stream: str, update_marts: bool = True) -> None:
    """Note that a new stream, named by its checkpoint, takes over the stored versions as its state."""
    if not warehouse.knows_stream(stream):
        with warehouse.change() as state:
            prepare(warehouse, marts=update_marts)
            state.version_stream = stream


def merge_changes(warehouse: Warehouse, arrived: DataFrame, replaced: DataFrame, winners: DataFrame, key: str, stream: str,
                  update_marts: bool = True) -> None:
    """Merge a micro-batch whose winning and replaced versions the state of ``stream`` told.

    Where another job has changed the stored versions since the stream's last batch, its state
    is out of date, and the arrived rows are merged like any load.
    """
    with warehouse.change() as state:
        prepare(warehouse, key, update_marts)
        if state.version_stream != stream:
            merge_rows(warehouse, arrived, key, update_marts)
        elif key not in state.version_loads:
            warehouse.append_raw(arrived, key)
            _merge_winners(warehouse, replaced, winners, key, update_marts)
            state.version_stream = stream


def merge_load(warehouse: Warehouse, archive_docs: DataFrame, loaded_at: dt.datetime, periods=None,
               update_marts: bool = True, strict: bool = False) -> None:
    """Append one load of archive documents and merge it into stored versions (and marts)."""
    key = load_key(loaded_at, select_periods(archive_docs, periods))
    with warehouse.change() as state:
        prepare(warehouse, key, update_marts)
        new_rows = warehouse.ingest(archive_docs, loaded_at, periods, strict, key)
        if key not in state.version_loads:
            _merge_appended(warehouse, new_rows, key, update_marts)


def withdraw_load(warehouse: Warehouse, first: dt.date, last: dt.date, publication: str | None = None) -> DataFrame:
    """Take back the rows loaded on the days from ``first`` to ``last``; return each count that changes.

    Versions that a withdrawn one had replaced count again, on their own day. Raw table, versions
    and marts change in one step; a second run finds nothing to withdraw. Rows of a base folder
    are not the warehouse's own and stay.
    """
    with warehouse.change() as state:
        prepare(warehouse)
        raw = warehouse.or_empty(warehouse.raw_with_load(), RAW_WITH_LOAD)
        faulty = F.to_date(LOADED_AT).between(F.lit(first), F.lit(last))
        if publication is not None:
            faulty = faulty & F.col("publication").eqNullSafe(F.lit(publication))
        faulty = F.coalesce(faulty, F.lit(False))
        loads = _values(raw.where(faulty), "_load")
        keys = cut_lineage(raw.where(faulty).select(*URL_KEYS).distinct())
        warehouse.write(raw.where(F.col("_load").isin(loads) & ~faulty), "raw_articles", replace=loads)
        replaced = cut_lineage(_stored_versions_of(warehouse, keys))
        remaining = _null_safe_join(warehouse.raw_history(), keys, URL_KEYS, "left_semi")
        winners = cut_lineage(_winners(warehouse, replaced, remaining))
        replace_versions(warehouse, replaced, winners)
        delta = cut_lineage(count_changes(winners, replaced, warehouse.stop_words()))
        months = _values(warehouse.with_month(delta), "_month")
        before = warehouse.or_empty(warehouse.raw_counts(), COUNTS_WITH_MONTH).where(F.col("_month").isin(months))
        merge_counts(warehouse, delta)
        state.version_loads = state.count_loads = warehouse.raw_loads()
    old = before.select(*COUNT_KEYS, F.col("frequency").alias("_old"))
    found = _null_safe_join_keep(delta, old, COUNT_KEYS).withColumn("frequency_before", F.coalesce("_old", F.lit(0)))
    return found.select(*COUNT_KEYS, "frequency_before", (F.col("frequency_before") + F.col("frequency")).alias("frequency_after"))


def load_missing_documents(warehouse: Warehouse, archive_docs: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Load the archive documents that the raw table lacks, and account for those of every file.

    Two articles are the same if outlet, URL, publication time and headline are. Each missing one is
    loaded once and counts for the earliest archive month that holds it; its other copies are
    ``repeated``. Undated documents go to quarantine and count as ``rejected``. All tables change
    in one step; a second run loads nothing.
    """
    month = ["archive_year", "archive_month"]
    file = ["publication", *month]
    accepted = archives.flatten_archives(archive_docs, keep=month)
    details = F.min(F.struct("author", "news_desk")).alias("details")
    copies = accepted.groupBy(*ARTICLE_KEYS, *month).agg(F.count(F.lit(1)).alias("n"), details)
    with warehouse.change():
        known = warehouse.raw_history().select(*ARTICLE_KEYS).distinct().withColumn("known", F.lit(True))
        in_order = Window.partitionBy(*ARTICLE_KEYS).orderBy(*month)
        copies = _null_safe_join_keep(copies, known, ARTICLE_KEYS).withColumn("first", F.row_number().over(in_order) == 1)
        copies = cut_lineage(copies.withColumn("loaded", (F.col("known").isNull() & F.col("first")).cast("long")))
        missing = copies.where("loaded = 1").select(*ARTICLE_KEYS, "details.*", wall_clock_literal(loaded_at).alias(LOADED_AT))
        key = load_key(loaded_at, missing)
        rejects = archives.archive_rejects(archive_docs)
        warehouse.quarantine_load(rejects, load_key(loaded_at, rejects))
        if not missing.isEmpty():
            merge_rows(warehouse, missing, key)
    held = F.when(F.col("known"), F.col("n")).otherwise(0)
    found = copies.groupBy(*file).agg(
        F.sum(held).alias("present"), F.sum("loaded").alias("loaded"), F.sum(F.col("n") - held - F.col("loaded")).alias("repeated")
    )
    files = archive_docs.groupBy(*file).agg(F.count(F.lit(1)).alias("documents"))
    bad = archives.archive_rejects(archive_docs).groupBy(*file).agg(F.count(F.lit(1)).alias("rejected"))
    counted = files.join(bad, file, "left").join(found, file, "left").fillna(0, ["rejected", "present", "loaded", "repeated"])
    return counted.select(*file, "documents", "rejected", "present", "loaded", "repeated")


def staged_view(versions: DataFrame) -> DataFrame:
    """Stored versions as staged articles without ids (winners without a headline left out)."""
    return present_articles(drop_null_headlines(versions))


def merge_latest_articles(warehouse: Warehouse, archive_docs: DataFrame, loaded_at: dt.datetime, periods=None) -> DataFrame:
    merge_load(warehouse, archive_docs, loaded_at, periods, update_marts=False)
    return staged_view(warehouse.or_empty(warehouse.versions(), schemas.RAW_ARTICLES))


def incremental_mart_refresh(warehouse: Warehouse, archive_docs: DataFrame, loaded_at: dt.datetime, periods=None) -> DataFrame:
    merge_load(warehouse, archive_docs, loaded_at, periods, update_marts=True)
    return warehouse.counts()
