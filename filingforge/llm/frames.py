"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, struct, xxhash64

from filingforge.operators.groups import top_n_per_group

# Extra rows drawn on top of 2x oversampling, so that even very small samples almost always reach the requested size.
_OVERSAMPLING_MARGIN = 30


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD so that tasks can decode it."""
    return make_valid_utf8(as_column(text).cast("string"))


def row_key(key: Column | str, text: Column | str) -> list[Column]:
    """Return 64-bit ``key_hash`` and ``text_hash`` columns that identify documents even if ``key`` is null or duplicated."""
    return [xxhash64(key).alias("key_hash"), xxhash64(text).alias("text_hash")]


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct so they pass through an operator without column name collisions."""
    return struct(df["*"]).alias("row")


def bounded_sample(
    df: DataFrame, key: str, size: int, population: Column, by: Sequence[str]
) -> DataFrame:
    """Sample at most ``size`` rows per group, ordered by a hash of ``key`` and numbered from 1 in ``rank_no``.

    Rows are deduplicated by key within each group. ``population`` is the number of distinct keys in a row's group,
    used to prefilter rows during the scan, before ranking.
    """
    uniform_hash = pmod(xxhash64(key, lit("sample")), 2**52) / 2**52
    candidates = df.filter(uniform_hash * population < 2 * size + _OVERSAMPLING_MARGIN)
    return top_n_per_group(
        candidates.dropDuplicates([*by, key]), by, [uniform_hash], size
    )
