from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingforge.plans import filings
from filingforge.plans.days import dates_to_fetch, plan_days, schedule_days
from filingforge.settings import RunSettings, parse_type_list
from tests.support.brute_force import (
    get_planned_days,
    get_planned_filings,
    read_input_tables,
)
from tests.support.builders import frame
from tests.support.compare import assert_same_rows, collect_rows

RUN_DATE = date(2024, 3, 5)
days = st.integers(-3, 25).map(lambda days_ago: RUN_DATE - timedelta(days=days_ago))


def make_day_ledger(spark, fetched_days):
    return frame(
        spark,
        "fetch_progress",
        [{"fetch_date": day, "doc_count": 0} for day in fetched_days],
    )


@settings(max_examples=20, deadline=None, database=None)
@given(st.sets(days), days, st.none() | st.integers(0, 15), st.sampled_from([0, 1, 7]))
def test_planned_days_match_reference_implementation(
    spark, fetched_days, start_date, max_days, recent_days
):
    run = RunSettings(
        run_date=RUN_DATE,
        start_date=start_date,
        max_days=max_days,
        recent_days=recent_days,
    )
    assert_same_rows(
        plan_days(make_day_ledger(spark, fetched_days), run),
        get_planned_days(fetched_days, run).items(),
    )


def test_schedule_matches_backlog_of_successive_runs(spark):
    run = RunSettings(run_date=RUN_DATE, start_date=date(2024, 2, 1), max_days=12)
    fetched_days = {date(2024, 2, 10), date(2024, 2, 27), date(2023, 1, 1)}
    schedule = collect_rows(schedule_days(make_day_ledger(spark, fetched_days), run))
    for run_no in range(1, 8):
        backlog = {
            day
            for day, reason in get_planned_days(fetched_days, run).items()
            if reason == "backlog"
        }
        assert {
            day for day, _, scheduled_run_no in schedule if scheduled_run_no == run_no
        } == backlog
        fetched_days |= backlog


def test_missing_progress_table_is_treated_as_empty(spark, tmp_path):
    assert_same_rows(
        dates_to_fetch(spark, str(tmp_path)),
        get_planned_days(set(), RunSettings()).items(),
    )


@pytest.mark.parametrize(
    ("types", "cap"),
    [("120", 9), (" 120, 130,,140 ", 40), ("120", None), ("120", 0), (" , ", 5)],
)
def test_queue_orders_latest_submissions_first(
    spark, monkeypatch, as_if_large, awkward, types, cap
):
    monkeypatch.setattr(filings, "MAX_TOP_K", 10)
    run = RunSettings(filing_types=parse_type_list(types), max_filings=cap)
    expected = enumerate(get_planned_filings(read_input_tables(awkward), run), 1)
    assert_same_rows(
        filings.docs_to_fetch(spark, awkward, run).select("queue_position", "doc_id"),
        expected,
    )


def test_batch_numbers_restart_for_each_run(spark):
    pending = spark.range(7).selectExpr(
        "string(id) AS doc_id", "'same time' AS last_submitted"
    )
    schedule = (
        filings.schedule_filings(pending, per_run=5, per_batch=2)
        .orderBy("doc_id")
        .select("run_no", "batch_no")
    )
    assert collect_rows(schedule) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (1, 3),
        (2, 1),
        (2, 1),
    ]


def test_rejects_negative_max_days():
    with pytest.raises(ValueError, match="max_days"):
        RunSettings(max_days=-1)
