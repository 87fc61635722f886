"""Plan which daily filing lists a run loads.

Every DataFrame here has one row per calendar day: a few thousand rows, regardless of filing volume.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, desc, lit

from filingforge.operators.groups import top
from filingforge.settings import DEFAULT_RUN_SETTINGS, RunSettings
from filingforge.sources.tables import read_table


def _build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    day_offsets = spark.range(
        0, max(0, (end_date - start_date).days + 1), numPartitions=1
    )
    return day_offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("fetch_date")
    )


def _find_backlog_days(day_ledger: DataFrame, settings: RunSettings) -> DataFrame:
    end_date = min(settings.run_date, settings.first_recent_day - timedelta(days=1))
    return _build_calendar(day_ledger.sparkSession, settings.start_date, end_date).join(
        day_ledger, "fetch_date", "left_anti"
    )


def plan_days(day_ledger: DataFrame, settings: RunSettings) -> DataFrame:
    """Return every date in the lookback window, loaded or not, plus the latest backlog dates up to the run limit."""
    recent = _build_calendar(
        day_ledger.sparkSession, settings.first_recent_day, settings.run_date
    )
    backlog = _find_backlog_days(day_ledger, settings)
    if settings.backlog_places is not None:
        backlog = backlog.orderBy(desc("fetch_date")).limit(settings.backlog_places)
    return recent.withColumn("reason", lit("recent")).unionByName(
        backlog.withColumn("reason", lit("backlog"))
    )


def schedule_days(day_ledger: DataFrame, settings: RunSettings) -> DataFrame:
    """Assign every backlog date to a backfill run, newest first.

    ``run_no`` is null if the lookback window exhausts the run limit, since the backlog would never be processed.
    """
    # The backlog cannot exceed the full date range, so this limit ranks every backlog date.
    total_days = max(1, (settings.run_date - settings.start_date).days + 1)
    days_per_run = (
        total_days if settings.backlog_places is None else settings.backlog_places
    )
    return top(
        _find_backlog_days(day_ledger, settings), [desc("fetch_date")], total_days
    ).selectExpr(
        "fetch_date",
        "CAST(rank_no AS BIGINT) AS queue_position",
        f"(rank_no - 1) DIV nullif({days_per_run}, 0) + 1 AS run_no",
    )


def dates_to_fetch(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Return the next run's dates: always the last seven days, then the backlog, newest first, up to the run limit."""
    return plan_days(read_table(spark, folder, "fetch_progress"), settings)


def date_backfill_runs(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_RUN_SETTINGS
) -> DataFrame:
    """Schedule all backlog dates across successive runs, respecting the run limit."""
    return schedule_days(read_table(spark, folder, "fetch_progress"), settings)
