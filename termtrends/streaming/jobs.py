"""Streaming ingest, article upserts, count maintenance and window fitting.

Each job reads landed files as a stream with a fixed schema and applies every
micro-batch with ``foreachBatch``. The batch id names the batch's load, and every
batch step is idempotent (a replayed batch overwrites what its first attempt wrote),
so together with the stream checkpoint a restart at any point neither loses nor
duplicates rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from termtrends import schemas
from termtrends.plans import incremental, modeling
from termtrends.plans.warehouse import Warehouse
from termtrends.session import cut_lineage
from termtrends.sources.archives import LANDED_FILE, archive_docs_of
from termtrends.streaming.versions import ARRIVED, REPLACED, WINS, version_changes, versions_that

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_key(batch: DataFrame, batch_id: int) -> str:
    """Name of a micro-batch's load: the stream's own id, which its checkpoint keeps, and the batch."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{stream}-{batch_id:012d}"


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, then stop (a restartable, scheduled stream)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block keep their state in RocksDB, which need not fit in memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _stream(spark: SparkSession, folder: str, schema, max_files: int, fmt: str = "parquet", **options) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(folder)


def stream_ingest_archives(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                           max_files: int = 64) -> DataFrame:
    """Append newly landed archive documents to the raw table, quarantining undated ones."""
    files = _stream(spark, landing, LANDED_FILE, max_files, fmt="json", multiLine="true", mode="FAILFAST")

    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.ingest(batch, loaded_at=None, key=batch_key(batch, batch_id))

    run_available(archive_docs_of(files).writeStream.foreachBatch(apply), checkpoint)
    return warehouse.or_empty(warehouse.own_raw(), schemas.RAW_ARTICLES)


def _merge_versions(spark: SparkSession, versions_folder: str, warehouse: Warehouse, checkpoint: str, max_files: int,
                    update_marts: bool) -> None:
    """Merge arriving article versions; the stream's state knows the versions they replace."""
    incremental.follow_versions(warehouse, checkpoint, update_marts)
    rows = _stream(spark, versions_folder, schemas.RAW_ARTICLES, max_files)
    changes = version_changes(rows, warehouse.home_of(F.col("_etl_loaded_at_date")), warehouse.versions_with_home())

    def apply(batch: DataFrame, batch_id: int) -> None:
        key, found = batch_key(batch, batch_id), cut_lineage(batch)
        arrived, replaced, winners = (versions_that(found, change) for change in (ARRIVED, REPLACED, WINS))
        incremental.merge_changes(warehouse, arrived, replaced, winners, key, checkpoint, update_marts)

    with _state_on_disk(spark):
        run_available(changes.writeStream.foreachBatch(apply), checkpoint)


def stream_latest_articles(spark: SparkSession, versions_folder: str, warehouse: Warehouse, checkpoint: str,
                           max_files: int = 64) -> DataFrame:
    """Upsert arriving article versions into the stored versions; return the staged view."""
    _merge_versions(spark, versions_folder, warehouse, checkpoint, max_files, update_marts=False)
    return incremental.staged_view(warehouse.or_empty(warehouse.versions(), schemas.RAW_ARTICLES))


def stream_daily_term_counts(spark: SparkSession, versions_folder: str, warehouse: Warehouse, checkpoint: str,
                             max_files: int = 64) -> DataFrame:
    """Maintain daily term counts as versions arrive, retracting superseded versions."""
    _merge_versions(spark, versions_folder, warehouse, checkpoint, max_files, update_marts=True)
    return warehouse.or_empty(warehouse.counts(), schemas.DAILY_TERM_COUNTS)


def stream_window_requests(spark: SparkSession, requests_folder: str, warehouse: Warehouse, trials: DataFrame,
                           checkpoint: str, max_files: int = 64, min_frequency: int = 50) -> DataFrame:
    """Fit each newly requested window that has no run; outputs first, then the run row."""
    requests = _stream(spark, requests_folder, schemas.WINDOW_REQUESTS, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        modeling.backfill_trend_models(warehouse, trials, batch, min_frequency)

    run_available(requests.writeStream.foreachBatch(apply), checkpoint)
    return modeling.stored_fits(warehouse)
