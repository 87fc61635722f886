"""Audit log of release attempts, including the failing keys of blocked builds.

A blocked build is never published and the next load changes its sources, so its failures cannot be reproduced
later. Its findings are therefore persisted at the time it is blocked::

    audits/
        00000001.json                     released build: the outcome of each test
        00000002/    00000002.json        blocked build: all findings of the blocking tests, plus the outcomes

The outcomes file is written last and acts as the commit marker. Recording a released build runs no Spark job.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType

from filingforge.quality.audit import DataTest
from filingforge.schemas import BIGINT, INT, build_schema
from filingforge.sources.tables import SourceError
from filingforge.store import files
from filingforge.store.layout import Store
from filingforge.store.table import MAX_ROWS_PER_FILE, create_empty_dataframe

_OUTCOMES_SCHEMA = build_schema(
    DataTest._fields,
    attempt_no=INT,
    is_blocking=BooleanType(),
    failure_count=BIGINT,
    is_released=BooleanType(),
)
_FINDINGS_SCHEMA = build_schema([*DataTest._fields, "key"], found=DoubleType())


def record_attempt(
    store: Store,
    failure_counts: Mapping[DataTest, int],
    blocking_tests: Collection[DataTest],
    is_released: bool,
    evidence: Sequence[DataFrame] = (),
) -> int:
    """Record each test's outcome and the ``normalize_findings`` output in ``evidence``. Return the attempt number."""
    # Never reuse the number of an interrupted attempt, so its orphaned findings are not attributed to a later one.
    attempt_no = max((int(name[:8]) for name in _entries(store)), default=0) + 1
    if evidence:
        writer = reduce(DataFrame.union, evidence).write.option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        writer.parquet(_get_attempt_path(store, attempt_no))
    tests = sorted({*failure_counts, *blocking_tests})
    outcomes = [
        (
            *test,
            attempt_no,
            test in blocking_tests,
            failure_counts.get(test),
            is_released,
        )
        for test in tests
    ]
    json_lines = "".join(
        f"{json.dumps(dict(zip(_OUTCOMES_SCHEMA.names, outcome)))}\n"
        for outcome in outcomes
    )
    files.write_text(
        store.spark, f"{_get_attempt_path(store, attempt_no)}.json", json_lines
    )
    return attempt_no


def read_attempt_outcomes(store: Store) -> DataFrame:
    """Return one row per attempt and test. ``failure_count`` is null for a blocking test that was not run."""
    paths = [
        f"{_get_attempt_path(store, attempt_no)}.json"
        for attempt_no in _list_attempts(store)
    ]
    outcomes = (
        store.spark.read.schema(_OUTCOMES_SCHEMA).json(paths)
        if paths
        else create_empty_dataframe(store.spark, _OUTCOMES_SCHEMA)
    )
    return outcomes.selectExpr("attempt_no", "* EXCEPT (attempt_no)")


def read_attempt_findings(store: Store, attempt_no: int | None = None) -> DataFrame:
    """Return the normalized findings that blocked an attempt (by default the latest). Empty if it was released."""
    attempts = _list_attempts(store)
    selected_attempt = max(attempts, default=1) if attempt_no is None else attempt_no
    if selected_attempt not in attempts:
        raise SourceError(f"{store.root} has no release attempt {selected_attempt}")
    if not files.exists(store.spark, _get_attempt_path(store, selected_attempt)):
        return create_empty_dataframe(store.spark, _FINDINGS_SCHEMA)
    return store.spark.read.schema(_FINDINGS_SCHEMA).parquet(
        _get_attempt_path(store, selected_attempt)
    )


def _get_attempt_path(store: Store, attempt_no: int) -> str:
    return f"{store.root}/audits/{attempt_no:08d}"


def _entries(store: Store) -> list[str]:
    return [
        name
        for name in files.list_names(store.spark, f"{store.root}/audits")
        if name[:8].isdigit()
    ]


def _list_attempts(store: Store) -> list[int]:
    return sorted(int(name[:8]) for name in _entries(store) if name.endswith(".json"))
