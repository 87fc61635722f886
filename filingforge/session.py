"""SparkSession setup, checkpointing and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Static configs that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Beyond 2,000 shuffle partitions Spark reports average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh has more codegen stages than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting the facts by using a shuffled hash join when the build side's partitions fit this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming queries keep state for every filing ever seen, so it must stay off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings and ``conf``. The library also works in any other session."""
    builder = SparkSession.builder.appName("filingforge").config(
        map={**STARTUP_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="filingforge-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back, so later steps survive executor loss.

    A written table gives the planner accurate size statistics. ``checkpoint()`` would keep the old plan's estimates
    and constraints, which grow exponentially in a loop.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as job totals. Uses Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files as soon as it finishes instead of waiting for garbage collection.

    A job that writes its steps sequentially then only needs enough local disk for the largest step.
    """
    return with_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving partitioning and row order within each partition."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark jobs concurrently. Waits for all to finish, then raises the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
