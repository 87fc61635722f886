"""Start and run the streaming jobs.

Spark's checkpoint tracks each job's processed files and aggregation state. On restart, Spark replays the
unfinished micro-batch. This is safe because every job writes idempotently by replacing rows by key.

No job sets a watermark: a listing can be corrected or withdrawn years later, so late data is never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from filingforge.schemas import INPUT_SCHEMAS
from filingforge.sources.tables import SourceError
from filingforge.store import files
from filingforge.store.layout import Store

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one, which could skip a copied backfill.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``input_dir/name.parquet`` as a stream, using the table's predefined schema."""
    if not files.exists(spark, f"{input_dir}/{name}.parquet"):
        raise SourceError(f"{input_dir} holds no {name}.parquet to stream")
    # A glob pattern lets the path be either a single file or a directory that receives new files.
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[name])
        .parquet(f"{input_dir}/{{{name}}}.parquet")
    )


def stream_file_tree(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of ``sources.landing.read_file_tree``. A new zero-byte file triggers a batch but has no row."""
    reader = _create_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.load(root, "binaryFile", _BINARY_FILE_SCHEMA).select(
        "path", "length", "content"
    )


def start_job(
    store: Store,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of new or updated rows to ``write_batch``.

    With a trigger ``interval`` such as '5 minutes', the query runs indefinitely. Without one, it processes
    all data available at startup and then stops.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct value of ``keys`` once, in its first batch, with the batch timestamp as ``arrived_at``.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle. All rows in a batch share one
    timestamp, which is preserved on replay, so a key is new if and only if its min and max timestamps are equal.
    """
    grouped_by_key = stream.withColumn("seen_at", current_timestamp()).groupBy(*keys)
    timestamp_ranges = grouped_by_key.agg(
        F.min("seen_at").alias("arrived_at"), F.max("seen_at").alias("last_seen_at")
    )
    return timestamp_ranges.filter("arrived_at = last_seen_at").drop("last_seen_at")
