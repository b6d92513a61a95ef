"""The stored warehouse: raw history, quarantine, count marts, model runs and outputs.

A warehouse is a folder of Parquet tables. It may sit on top of a read-only *base*
folder of input tables (``loaded_articles``, ``model_runs``, ``model_outputs``,
``stop_list``): the raw history is the base raw table plus every batch this warehouse
appended, and likewise for runs and outputs.

Tables change in one step. Every write goes to a new folder, and a row appended to ``state``
names the folders that make up each table. A job that changes several tables appends it once,
at its end, so readers find all old tables or all new ones, wherever the job stops, and a
stopped job is simply run again. Folders that no state names any more are never read; they may
be deleted once no older reader is at work. A warehouse has one writer at a time.

* raw rows and rejects of a load have a partition of their own, named by the load's time and
  content, so a rerun of the same load replaces its rows;
* stored article versions and count marts remember which loads they hold. They may lag behind
  the raw table; the next merge or rebuild brings them up to date.
"""

from __future__ import annotations

import copy
import datetime as dt
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termtrends import schemas
from termtrends.functions.dates import wall_clock_literal
from termtrends.operators.articles import drop_null_headlines, latest_with_first_load, present_articles
from termtrends.operators.counts import daily_term_counts
from termtrends.operators.terms import clean_terms
from termtrends.operators.quality import DataQualityError
from termtrends.plans.pipeline import Marts, counts_of
from termtrends.session import computed_once
from termtrends.sources import archives
from termtrends.sources.stopwords import default_stop_words
from termtrends.sources.stopwords import stop_words as trimmed_stop_words
from termtrends.sources.tables import read_table

LOAD_KEY_FORMAT = "%Y%m%dT%H%M%S%f"
# Partition granularity of a warehouse, to be sized to the data: outlet hash slots lead every
# partition value (with many slots a load of one outlet rewrites only its own slot's
# partitions), and term totals are hash-bucketed within a slot. The defaults suit small
# warehouses; large ones raise both (for example 64 slots and 64 buckets).
OUTLET_SLOTS = 1
BUCKETS = 16
# Archive documents of a load for each file of its raw rows: few enough to write a load in parallel.
DOCS_PER_FILE = 50_000
MONTH_FIELD = T.StructField("_month", T.IntegerType())
HOME_FIELD = T.StructField("_home", T.IntegerType())
LOAD_FIELD = T.StructField("_load", T.StringType())
BUCKET_FIELD = T.StructField("_bucket", T.IntegerType())
RAW_WITH_LOAD = T.StructType(schemas.RAW_ARTICLES.fields + [LOAD_FIELD])


def outlet_slot(slots: int = OUTLET_SLOTS) -> F.Column:
    """Hash slot of the outlet: the outer level of every partition value, so a load of one
    outlet rewrites only the partitions of its slot."""
    return F.pmod(F.xxhash64("publication"), F.lit(slots)).cast("int")


def month_number(day) -> F.Column:
    """yyyymm of a date or timestamp, 0 for null."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)).cast("int")


def outlet_month(day, slots: int = OUTLET_SLOTS) -> F.Column:
    """Partition value: outlet slot * 1,000,000 + yyyymm (0 for the null day)."""
    return (outlet_slot(slots) * 1_000_000 + month_number(day)).cast("int")


def with_month(df: DataFrame, slots: int = OUTLET_SLOTS) -> DataFrame:
    """Partition column ``_month``: the outlet slot and month of the day."""
    return df.withColumn("_month", outlet_month(F.col("publication_date"), slots))


def with_term_bucket(df: DataFrame, slots: int = OUTLET_SLOTS, buckets: int = BUCKETS) -> DataFrame:
    """Partition column ``_bucket``: the outlet slot and a hash bucket of the term."""
    term = F.pmod(F.xxhash64("publication", "headline_term"), F.lit(buckets))
    return df.withColumn("_bucket", (outlet_slot(slots) * 10_000 + term).cast("int"))



OUTPUT_SCHEMA = T.StructType(schemas.MODEL_OUTPUTS.fields + [T.StructField("se_time", T.DoubleType(), True)])


STATE_SCHEMA = (
    "step long, outlet_slots int, term_buckets int, tables map<string, array<string>>,"
    " version_loads array<string>, count_loads array<string>, replaced_runs array<long>, version_stream string"
)
# The partition column of each stored table; the runs table has none.
PARTITION_OF = {
    "raw_articles": "_load",
    "quarantine": "_load",
    "versions": "_home",
    "daily_term_counts": "_month",
    "daily_totals": "_month",
    "term_totals": "_bucket",
    "outputs": "model_run_id",
}


@dataclass
class State:
    """What a warehouse holds: the folders of every table, and the loads in versions and marts.

    ``version_loads`` and ``count_loads`` are ``None`` until versions or marts are first built.
    ``version_stream`` is the checkpoint of the stream whose state equals the stored versions, if any.
    """

    outlet_slots: int
    term_buckets: int
    step: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    version_loads: set[str] | None = None
    count_loads: set[str] | None = None
    replaced_runs: set[int] = field(default_factory=set)
    version_stream: str | None = None


def load_key(loaded_at: dt.datetime, rows: DataFrame) -> str:
    """Name of a load: its time and a checksum of its rows, whatever their order.

    Different loads with one time stay apart, and a rerun of a stopped load finds its own
    rows again.
    """
    checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    total, count = rows.agg(checksum, F.count(F.lit(1))).first()
    return f"{loaded_at.strftime(LOAD_KEY_FORMAT)}-{int(total or 0) % (1 << 64):016x}-{count}"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if there is none; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Warehouse:
    """Tables of one warehouse folder, optionally layered over a base input folder.

    ``outlet_slots`` and ``term_buckets`` count for a new warehouse only; one that holds
    versions or marts is always opened with the settings it was written with.
    """

    def __init__(self, spark: SparkSession, root: str, base_root: str | None = None,
                 outlet_slots: int = OUTLET_SLOTS, term_buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.base_root = base_root
        self._new = State(outlet_slots, term_buckets)
        self._changing = False
        self.state = self._latest()

    @property
    def outlet_slots(self) -> int:
        return self.state.outlet_slots

    @property
    def term_buckets(self) -> int:
        return self.state.term_buckets

    def _latest(self) -> State:
        """The last recorded state."""
        states = read_if_present(self.spark, self.path("state"), STATE_SCHEMA)
        row = None if states is None else states.orderBy(F.desc("step")).first()
        if row is None:
            return copy.deepcopy(self._new)
        loads = [None if row[name] is None else set(row[name]) for name in ("version_loads", "count_loads")]
        return State(row["outlet_slots"], row["term_buckets"], row["step"], row["tables"], *loads, set(row["replaced_runs"]), row["version_stream"])

    @contextmanager
    def change(self) -> Iterator[State]:
        """Change tables: all at once when the block ends, or none if it fails.

        Within the block, this object reads what the block has written. Blocks may be nested;
        the outermost one counts.
        """
        if self._changing:
            yield self.state
            return
        self._changing, self.state = True, self._latest()
        before = copy.deepcopy(self.state)
        try:
            yield self.state
            if self.state != before:
                self._record(self.state)
                self.state.step += 1
        except BaseException:
            self.state = before
            raise
        finally:
            self._changing = False

    def _record(self, state: State) -> None:
        loads = [None if x is None else sorted(x) for x in (state.version_loads, state.count_loads)]
        row = (state.step + 1, state.outlet_slots, state.term_buckets, state.tables, *loads, sorted(state.replaced_runs), state.version_stream)
        self.spark.createDataFrame([row], STATE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("state"))

    def write(self, df: DataFrame, name: str, replace: Iterable | None = None, files: int | None = None) -> None:
        """Write rows of table ``name`` to a new folder, which joins the table.

        Its partitions take the place of those with the same value and of those in ``replace``.
        Rows are rebalanced on the partition column first, so each partition is written as few
        well-sized files (adaptive execution splits a hot one). Rows of a single partition need no
        such shuffle if the caller knows how many ``files`` suit them.
        """
        partition, folder = PARTITION_OF.get(name), f"_v={uuid.uuid4().hex}"
        path = os.path.join(self.path(name), folder)
        if partition is None:
            df.coalesce(1).write.parquet(path)
            written = {folder: None}
        else:
            sized = df.coalesce(files) if files else df.hint("rebalance", partition)
            sized.write.partitionBy(partition).parquet(path)
            values = self.spark.read.schema(df.schema).parquet(path).select(partition).distinct().collect()  # one for each partition
            written = {f"{folder}/{partition}={v[0]}": str(v[0]) for v in values}
        gone = {str(v) for v in replace or ()} | set(written.values())
        with self.change() as state:
            kept = [f for f in state.tables.get(name, []) if f.rpartition("/")[2].partition("=")[2] not in gone]
            state.tables[name] = [*kept, *written]
            if name == "versions":
                state.version_stream = None

    def knows_stream(self, checkpoint: str) -> bool:
        """Whether the stream with this checkpoint ever kept the stored versions."""
        states = read_if_present(self.spark, self.path("state"), STATE_SCHEMA)
        return states is not None and not states.where(F.col("version_stream") == checkpoint).isEmpty()

    def raw_loads(self) -> set[str]:
        """Names of the loads in the raw table."""
        return {f.rpartition("=")[2] for f in self.state.tables.get("raw_articles", [])}

    def with_month(self, df: DataFrame) -> DataFrame:
        return with_month(df, self.outlet_slots)

    def with_term_bucket(self, df: DataFrame) -> DataFrame:
        return with_term_bucket(df, self.outlet_slots, self.term_buckets)

    def home_of(self, first_load) -> F.Column:
        return outlet_month(first_load, self.outlet_slots)

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        """A stored table as of this object's state; ``None`` if it was never written."""
        folders = self.state.tables.get(name)
        if not folders:
            return None if folders is None else self.empty(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*(os.path.join(self.path(name), f) for f in folders)).select(*schema.fieldNames())

    def _base(self, name: str) -> DataFrame | None:
        if self.base_root is None:
            return None
        return read_table(self.spark, self.base_root, name)

    def _layered(self, base_name: str, own_name: str, schema: T.StructType, replaced: set[int] = frozenset()) -> DataFrame:
        own = self._read(own_name, schema)
        base = self._base(base_name)
        if base is not None and replaced:
            base = base.where(~F.col("model_run_id").isin(sorted(replaced)))
        parts = [p.select(*[c.name for c in schema.fields if c.name in p.columns]) for p in (base, own) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    # --- inputs and history ---------------------------------------------------------

    def raw_history(self) -> DataFrame:
        return self._layered("loaded_articles", "raw_articles", schemas.RAW_ARTICLES)

    def stop_words(self) -> DataFrame:
        """The warehouse's own stop list, else that of the base folder, else the default one."""
        own = read_if_present(self.spark, self.path("stop_list"), schemas.STOP_LIST)
        if own is None and self.base_root is not None:
            own = read_if_present(self.spark, os.path.join(self.base_root, "stop_list.parquet"), schemas.STOP_LIST)
        return trimmed_stop_words(own if own is not None else default_stop_words(self.spark))

    def runs(self) -> DataFrame:
        return self._layered("model_runs", "runs", schemas.MODEL_RUNS)

    def outputs(self) -> DataFrame:
        return self._layered("model_outputs", "outputs", OUTPUT_SCHEMA, self.state.replaced_runs)

    def quarantine(self) -> DataFrame | None:
        df = self._read("quarantine", T.StructType(archives_reject_fields()))
        return None if df is None else df.drop("_load")

    def raw_with_load(self) -> DataFrame | None:
        """Raw rows of this warehouse with ``_load``, the name of their load."""
        return self._read("raw_articles", RAW_WITH_LOAD)

    def own_raw(self) -> DataFrame | None:
        return self._read_partitioned("raw_articles", schemas.RAW_ARTICLES, LOAD_FIELD)

    # --- marts ----------------------------------------------------------------------

    def _read_partitioned(self, name: str, schema: T.StructType, partition: T.StructField) -> DataFrame | None:
        df = self._read(name, T.StructType(schema.fields + [partition]))
        return None if df is None else df.select(*[f.name for f in schema.fields])

    def raw_counts(self) -> DataFrame | None:
        """Stored counts with their month partition."""
        return self._read("daily_term_counts", T.StructType(schemas.DAILY_TERM_COUNTS.fields + [MONTH_FIELD]))

    def raw_totals_by_day(self) -> DataFrame | None:
        return self._read("daily_totals", T.StructType(schemas.DAILY_TOTALS.fields + [MONTH_FIELD]))

    def raw_totals_by_term(self) -> DataFrame | None:
        return self._read("term_totals", T.StructType(schemas.TERM_TOTALS.fields + [BUCKET_FIELD]))

    def counts(self) -> DataFrame | None:
        return self._read_partitioned("daily_term_counts", schemas.DAILY_TERM_COUNTS, MONTH_FIELD)

    def totals_by_day(self) -> DataFrame | None:
        return self._read_partitioned("daily_totals", schemas.DAILY_TOTALS, MONTH_FIELD)

    def totals_by_term(self) -> DataFrame | None:
        return self._read_partitioned("term_totals", schemas.TERM_TOTALS, BUCKET_FIELD)

    def versions(self) -> DataFrame | None:
        """The winning version of every (publication, url), headline or not."""
        return self._read_partitioned("versions", schemas.RAW_ARTICLES, HOME_FIELD)

    def versions_with_home(self) -> DataFrame | None:
        """Stored versions with ``_home``: the partition a URL lives in (outlet slot and month of first load)."""
        return self._read("versions", T.StructType(schemas.RAW_ARTICLES.fields + [HOME_FIELD]))

    def empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def or_empty(self, df: DataFrame | None, schema: T.StructType) -> DataFrame:
        return self.empty(schema) if df is None else df

    def marts(self) -> Marts:
        counts = self.counts()
        if counts is None:
            raise FileNotFoundError(f"no count marts in {self.root}; build the warehouse first")
        return Marts(counts, self.totals_by_day(), self.totals_by_term(), stored=True)

    def write_marts(self, counts: DataFrame) -> None:
        """Store ``counts`` as the count mart, and both totals made from it."""
        with self.change() as state:
            for name in ("daily_term_counts", "daily_totals", "term_totals"):
                state.tables[name] = []
            self.write(self.with_month(counts), "daily_term_counts")
            built = Marts.of(self.counts())
            self.write(self.with_month(built.totals_by_day), "daily_totals")
            self.write(self.with_term_bucket(built.totals_by_term), "term_totals")

    def rebuild_marts(self) -> DataFrame:
        """Rebuild the three count marts in full from all raw history; return the counts.

        Where winning versions are stored, they are brought up to date and counted, which
        saves choosing them again.
        """
        with self.change() as state:
            if state.version_loads is None:
                counts = counts_of(self.raw_history(), self.stop_words())
            else:
                if self.raw_loads() - state.version_loads:
                    self.rebuild_versions()
                articles = present_articles(drop_null_headlines(self.or_empty(self.versions(), schemas.RAW_ARTICLES)))
                counts = daily_term_counts(clean_terms(articles), self.stop_words())
            self.write_marts(counts)
            state.count_loads = self.raw_loads()
        return self.counts()

    def rebuild_versions(self) -> None:
        """Store the winning version of every URL of the raw history, under its home month."""
        latest = latest_with_first_load(self.raw_history())
        homed = latest.withColumn("_home", self.home_of(F.col("_first_load"))).drop("_first_load")
        with self.change() as state:
            state.tables["versions"] = []
            self.write(homed, "versions")
            state.version_loads = self.raw_loads()

    # --- ingest ---------------------------------------------------------------------

    def ingest(self, archive_docs: DataFrame, loaded_at: dt.datetime | None, periods=None, strict: bool = False,
               key: str | None = None) -> DataFrame:
        """Append flattened archive rows under their load; quarantine undated documents.

        ``key`` names the load (default: from ``loaded_at`` and the documents); rerunning a load with the
        same key replaces its rows instead of adding them again. A null ``loaded_at``
        stamps the processing time, never earlier than the file's landing. Returns the
        rows of this load as stored. In strict mode any reject fails the job before
        anything is written.
        """
        with computed_once(archives.select_periods(archive_docs, periods)) as chosen:
            accepted = archives.flatten_archives(chosen, keep=[F.col("landed_at").alias("_landed")])
            if loaded_at is None:
                stamp = F.greatest(F.localtimestamp(), F.col("_landed"))
            else:
                stamp = wall_clock_literal(loaded_at)
            accepted = accepted.withColumn("_etl_loaded_at_date", stamp).drop("_landed")
            rejects = archives.archive_rejects(chosen)
            if key is None:
                key = load_key(loaded_at, chosen) if loaded_at is not None else f"load-{uuid.uuid4().hex}"
            if strict:
                n_bad = rejects.count()
                if n_bad:
                    raise DataQualityError(f"{n_bad} archive documents have no valid publication time")
            files = 1 + chosen.count() // DOCS_PER_FILE
            with self.change():
                self.quarantine_load(rejects, key)
                self.append_raw(accepted, key, files)
        return self.load_rows(key)

    def quarantine_load(self, rejects: DataFrame, key: str) -> None:
        """Keep the rejected documents of load ``key``."""
        self._write_load(rejects, "quarantine", key)

    def append_raw(self, records: DataFrame, key: str, files: int | None = None) -> DataFrame:
        """Append raw article rows (already stamped with their load time) as load ``key``.

        Rerunning the same key replaces its rows; a new key adds rows, so loading a month
        twice duplicates raw rows (and, by design, no count). Returns the stored rows.
        With ``files`` they are written without a shuffle, as no more files than that.
        """
        self._write_load(records.select(*schemas.RAW_ARTICLES.fieldNames()), "raw_articles", key, files)
        return self.load_rows(key)

    def load_rows(self, key: str) -> DataFrame:
        """Raw rows stored under one load key."""
        stored = self.or_empty(self.raw_with_load(), RAW_WITH_LOAD)
        return stored.where(F.col("_load") == key).select(*schemas.RAW_ARTICLES.fieldNames())

    def _write_load(self, df: DataFrame, name: str, key: str, files: int | None = None) -> None:
        if not re.fullmatch(r"[\w.-]+", key):
            raise ValueError(f"a load is named by letters, digits, '_', '.' and '-', not {key!r}")
        self.write(df.withColumn("_load", F.lit(key)), name, [key], files)

    # --- model runs -----------------------------------------------------------------

    def write_outputs(self, outputs: DataFrame, runs: Iterable[int] = ()) -> None:
        """Store outputs under their run, in place of what the run had.

        ``runs`` names runs that lose their old outputs even if ``outputs`` has none for them.
        """
        with self.change() as state:
            self.write(outputs.select(*OUTPUT_SCHEMA.fieldNames()), "outputs", replace=runs)
            state.replaced_runs |= set(runs)

    def register(self, new_runs: DataFrame) -> None:
        """Add run rows. Done in one change with their outputs, they appear together."""
        self.write(new_runs.select(*schemas.MODEL_RUNS.fieldNames()), "runs")

    def own_runs(self) -> DataFrame | None:
        return self._read("runs", schemas.MODEL_RUNS)

    def own_outputs(self) -> DataFrame | None:
        return self._read("outputs", OUTPUT_SCHEMA)


def archives_reject_fields():
    return [
        T.StructField("publication", T.StringType()),
        T.StructField("archive_year", T.IntegerType()),
        T.StructField("archive_month", T.IntegerType()),
        T.StructField("web_url", T.StringType()),
        T.StructField("pub_date", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("_load", T.StringType()),
    ]


def build_warehouse(
    warehouse: Warehouse,
    archive_docs: DataFrame,
    loaded_at: dt.datetime,
    periods=None,
    strict: bool = False,
) -> DataFrame:
    """Ingest archive documents of ``periods`` and rebuild every count mart from all raw history.

    A newer version of a URL replaces older ones even across months, so marts are
    rebuilt in full rather than patched. Loading the same periods twice adds raw rows
    but changes no count.
    """
    with warehouse.change():
        warehouse.ingest(archive_docs, loaded_at, periods, strict)
        warehouse.rebuild_marts()
    return warehouse.counts()
