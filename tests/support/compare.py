"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from filingforge.schemas import INPUT_SCHEMAS


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return arrow_to_tuples(df.toArrow())


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def _is_close(actual_row: Sequence, expected_row: Sequence) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and floating-point rounding."""
    actual_counts, expected_counts = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows))
        for rows in (actual, expected)
    )

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    extra, missing = (
        sorted(rows.elements(), key=sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    mismatches = [pair for pair in zip(extra, missing) if not _is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def run_sql(folder: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``folder``. Tables passed in ``tables`` take precedence."""
    with duckdb.connect() as conn:
        for name in {**INPUT_SCHEMAS, **tables}:
            path = Path(folder, f"{name}.parquet")
            if name in tables:
                conn.register(name, tables[name])
            elif path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, may_be_empty: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert (
        may_be_empty or expected.num_rows
    ), "the tables give this statement nothing to compare"
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema.names} {actual.schema.types} != {expected.schema.names} {expected.schema.types}"
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
