"""Configuration for a single ingestion run."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from filingforge.codes import ANNUAL_REPORT
from filingforge.schemas import LIST_MEMBERS, LISTING_KEYS

# Data tests whose failure indicates a pipeline bug rather than bad source data.
DEFAULT_BLOCKING_TESTS = ("fanout", "mart_business_results.grain")


def parse_type_list(text: str) -> tuple[str, ...]:
    """Parse a comma-separated list of filing types, ignoring blank entries."""
    return tuple(filter(None, map(str.strip, text.split(","))))


@dataclass(frozen=True)
class InputNames:
    """JSON keys and ZIP member names used in landed files. Specify only those that override the defaults.

    Attributes:
        entry_keys: maps ``raw_documents`` columns to their JSON keys in a daily list entry.
        list_members: maps 'company' and 'fund' to the path of the CSV member in their ZIP archives.
    """

    entry_keys: Mapping[str, str] = field(default_factory=dict)
    list_members: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, defaults in [
            ("entry_keys", LISTING_KEYS),
            ("list_members", LIST_MEMBERS),
        ]:
            if unknown_keys := sorted(getattr(self, name).keys() - defaults.keys()):
                raise ValueError(f"{name} cannot name {', '.join(unknown_keys)}")
            object.__setattr__(self, name, {**defaults, **getattr(self, name)})
        if len(set(self.entry_keys.values())) < len(self.entry_keys):
            raise ValueError("two columns have the same entry key")


DEFAULT_INPUT_NAMES = InputNames()


@dataclass(frozen=True)
class RunSettings:
    """Scope and limits of an ingestion run.

    The library never reads the system clock, so runs are reproducible; the CLI passes
    today's date.

    Attributes:
        run_date: the latest date to load.
        start_date: the earliest date to load.
        recent_days: lookback window ending on ``run_date``, reloaded on every run to pick up edits and withdrawals.
        max_days: maximum days per run, including the lookback window. ``None`` means no limit.
        max_filings: maximum financial archives per run. ``None`` means no limit.
        filing_types: the filing types to load financial archives for.
        filings_per_commit: commit batch size. Committed batches are retained if the load fails.
        blocking_tests: the data tests that the build must pass to be released, see ``quality.audit``.
        names: the JSON keys and ZIP member names used in landed files.
    """

    run_date: date = date(2025, 6, 30)
    start_date: date = date(2016, 1, 1)
    recent_days: int = 7
    max_days: int | None = 1000
    max_filings: int | None = 1000
    filing_types: tuple[str, ...] = (ANNUAL_REPORT,)
    filings_per_commit: int = 100_000
    blocking_tests: tuple[str, ...] = DEFAULT_BLOCKING_TESTS
    names: InputNames = field(default_factory=InputNames)

    def __post_init__(self) -> None:
        for name in ("recent_days", "max_days", "max_filings"):
            if (getattr(self, name) or 0) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.filings_per_commit < 1:
            raise ValueError("filings_per_commit must be positive")

    @property
    def first_recent_day(self) -> date:
        """The first day of the lookback window, which is loaded even if already recorded in the ledger."""
        return max(
            self.start_date, self.run_date - timedelta(days=self.recent_days - 1)
        )

    @property
    def backlog_places(self) -> int | None:
        """The number of days available for backfill: ``max_days`` minus the lookback window."""
        if self.max_days is None:
            return None
        lookback_days = max(0, (self.run_date - self.first_recent_day).days + 1)
        return max(0, self.max_days - lookback_days)

    def uncapped(self) -> "RunSettings":
        """Return a copy without the ``max_days`` and ``max_filings`` limits."""
        return replace(self, max_days=None, max_filings=None)


DEFAULT_RUN_SETTINGS = RunSettings()
UNCAPPED_RUN_SETTINGS = DEFAULT_RUN_SETTINGS.uncapped()
