"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from aeromart.sources.csv_files import scan_lines, split_headers, unhide, watch_files
from aeromart.sources.schemas import Schema, to_ddl
from aeromart.sources.scratch import cached, temporary_scratch

# By default, Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "365000d"
# Limit the micro-batch size when processing a backlog, because a batch may be cached.
BYTES_PER_BATCH = 32 << 30
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(source_dir)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available data in as many micro-batches as needed, then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def watch_csv_folder(
    spark: SparkSession,
    source_dir: str,
    encoding: str,
    load_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``load_batch`` with the non-header lines and batch number of each batch of new files.

    Files whose names start with ``_`` or ``.`` are discovered at startup and after each batch.
    """
    alias_dir = f"{checkpoint}-aliases"

    def load_files(batch: DataFrame, batch_no: int) -> None:
        new_files = sorted(set(batch.collect()))
        source_paths = [path for path, is_alias in new_files if not is_alias]
        alias_paths = [path for path, is_alias in new_files if is_alias]
        with temporary_scratch(spark):
            load_batch(
                split_headers(scan_lines(spark, source_paths, encoding, alias_paths))[
                    1
                ],
                batch_no,
            )
        unhide(spark, source_dir, alias_dir)

    unhide(spark, source_dir, alias_dir)
    paths_df = watch_files(
        build_file_stream_reader(spark, files_per_batch), source_dir, alias_dir
    )
    return start(paths_df.writeStream.foreachBatch(load_files), checkpoint, interval)


def state_settings(
    spark: SparkSession, num_partitions: int | None, on_disk: bool
) -> dict[str, str]:
    """Return Spark settings for starting a stateful query; its checkpoint pins them permanently.

    State partitions are never coalesced, so the default is one per core rather than the high count
    used for large batch shuffles. Set ``on_disk`` for state that can outgrow the heap: it selects
    RocksDB unless the session already configures a state store provider.
    """
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
    if on_disk:
        settings[STATE_STORE_SETTING] = spark.conf.get(
            STATE_STORE_SETTING, ROCKSDB_STORE
        )
    return settings


def for_each_batch(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and its number, caching it to avoid rereads.

    Spark commits progress after ``write_batch`` returns and replays the batch after a crash, so
    ``write_batch`` must be idempotent. Its scratch directories are removed when the batch ends.
    """

    def write_cached(batch: DataFrame, batch_no: int) -> None:
        with temporary_scratch(stream.sparkSession), cached(batch):
            write_batch(batch, batch_no)

    return stream.writeStream.foreachBatch(write_cached)
