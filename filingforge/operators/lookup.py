"""Skew-resistant joins using broadcasting and key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from filingforge.session import materialize, shuffle_partitions

ROWS_PER_SLICE_SETTING = "spark.filingforge.rowsPerSlice"
ROWS_PER_SLICE = 50_000

# Only the most frequent keys are salted, which bounds the size of the hot key broadcast. Any other key
# holds less than 1 / MAX_HOT_KEYS of the rows and is joined without being split.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 50_000

# A hash table cannot spill, so limit the build side to this many input file bytes per task.
MAX_HASHED_BYTES = 2**23

_SLICES, _SALT = "_slices", "_salt"


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, share: float = 1) -> bool:
    """Return whether the estimated size of ``df``, scaled by ``share``, is within ``broadcast_limit``."""
    return _estimated_bytes(df) * share <= broadcast_limit(df.sparkSession)


def suits_hash_join(lookup_df: DataFrame) -> bool:
    """Return whether ``lookup_df`` is too large to broadcast but each shuffle partition fits in task memory."""
    spark = lookup_df.sparkSession
    return (
        broadcast_limit(spark)
        < _estimated_bytes(lookup_df)
        <= MAX_HASHED_BYTES * shuffle_partitions(spark)
    )


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target row count per salt bucket. Keys with more rows are considered hot."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(ROWS_PER_SLICE)))


def key_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each distinct value of ``keys``."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key in ``df`` has enough rows for ``lookup_join`` to salt it."""
    return not _find_hot_keys(key_sizes(df, list(keys)), list(keys)).isEmpty()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread: str | Sequence[str],
    where: Column | None = None,
    costly: bool = False,
    sizes: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per join key.

    A lookup table within the broadcast limit is broadcast. Otherwise the rows of ``df`` are counted per key,
    each hot key is split into salt buckets in proportion to its row count, and its lookup rows are replicated
    to every bucket. Adaptive query execution (AQE) alone is not enough: it does not optimise a skewed join
    when the lookup table comes directly from an aggregation on the join key.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        spread: columns of ``df`` that vary within a key. The salt is derived from their hash, so it is
            deterministic across task retries. Exact duplicates share a bucket, which AQE can split, since
            salting makes both sides plain shuffles. May be empty if every key has one row.
        where: an additional join condition.
        costly: whether to materialize ``df`` before counting its keys, to avoid computing it twice.
        sizes: precomputed or estimated ``row_count`` values, one row per key. Skips the counting step; inaccurate
            counts only affect task balance.
        hashed: use a shuffle hash join with the lookup table as the build side. This avoids sorting ``df``, which
            spills when rows are wide. See ``suits_hash_join``.
    """
    keys = _as_list(on)
    if fits_broadcast(lookup_df):
        lookup_df, hashed = broadcast(lookup_df), False
    elif spread:
        df = materialize(df) if costly else df
        hot_keys = _find_hot_keys(key_sizes(df, keys) if sizes is None else sizes, keys)
        df = _with_salt(df, hot_keys, keys, _SALT, _as_list(spread))
        lookup_df = _with_salt(lookup_df, hot_keys, keys, _SALT)
        keys = [*keys, _SALT]
    lookup_df = lookup_df.hint("shuffle_hash") if hashed else lookup_df
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    join_condition = key_conditions if where is None else [*key_conditions, where]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        _SALT, *key_aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: str, left_hash_col: str, right_hash_col: str
) -> DataFrame:
    """Inner join two DataFrames whose join key may be skewed on either or both sides.

    Each side's hot keys are split into salt buckets by hashing its hash column. Matching rows on the other side are
    replicated, so every pair of buckets can be joined in a separate task.
    """
    left_hot, right_hot = (
        _find_hot_keys(key_sizes(df, [on]), [on]) for df in (left, right)
    )
    left = _with_salt(
        _with_salt(left, left_hot, [on], "_left", [left_hash_col]),
        right_hot,
        [on],
        "_right",
    )
    right = _with_salt(
        _with_salt(right, right_hot, [on], "_right", [right_hash_col]),
        left_hot,
        [on],
        "_left",
    )
    return left.join(right, [on, "_left", "_right"]).drop("_left", "_right")


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(sizes: DataFrame, keys: list[str]) -> DataFrame:
    bucket_size = rows_per_slice(sizes.sparkSession)
    num_buckets = least(ceil(col("row_count") / bucket_size), lit(MAX_SLICES)).cast(
        "int"
    )
    return (
        sizes.filter(col("row_count") > bucket_size)
        .select(*keys, num_buckets.alias(_SLICES))
        .orderBy(desc(_SLICES), *keys)
        .limit(MAX_HOT_KEYS)
        .toDF(*[f"_hot_{key}" for key in keys], _SLICES)
    )


def _with_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: list[str],
    salt_col: str,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Salt each row by hashing ``spread``, or replicate it to all of its key's buckets if ``spread`` is empty."""
    # Use null-safe equality because rows with a null key must be salted too.
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    num_buckets = coalesce(_SLICES, lit(1))
    salt = (
        pmod(xxhash64(*spread), num_buckets).cast("int")
        if spread
        else explode(sequence(lit(0), num_buckets - 1))
    )
    return df.join(broadcast(hot_keys), join_condition, "left").select(
        *df.columns, salt.alias(salt_col)
    )


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
