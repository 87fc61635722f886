"""Define the tables in a store and the key used to replace rows in each."""

from collections.abc import Iterable
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingforge.catalog import PUBLISHED_TABLES
from filingforge.schemas import (
    DOC_TYPES_SCHEMA,
    ERROR_REPLIES_SCHEMA,
    LEDGER_SCHEMAS,
    RAW_SCHEMAS,
    REJECTED_FILES_SCHEMA,
)
from filingforge.session import run_concurrently, create_scratch_path
from filingforge.store import files
from filingforge.store.table import RELEASES, Load, Table, create_empty_dataframe

SOURCE_TABLES = (*RAW_SCHEMAS, *LEDGER_SCHEMAS)
MARTS = ("mart_documents", "mart_companies", "mart_funds", "mart_business_results")

STORED_SCHEMAS = {
    **RAW_SCHEMAS,
    **LEDGER_SCHEMAS,
    "doc_types": DOC_TYPES_SCHEMA,
    "rejected_files": REJECTED_FILES_SCHEMA,
    "error_replies": ERROR_REPLIES_SCHEMA,
    **{name: PUBLISHED_TABLES[name].schema for name in MARTS},
}

# Keyword arguments for Table. Tables not listed here only support full overwrites.
_TABLE_LAYOUTS = {
    "raw_documents": {"key": ["fetch_date"], "spread": ["doc_id"], "followed": True},
    "raw_financial_facts": {
        "key": ["doc_id"],
        "spread": ["row_seq"],
        "indexed": True,
        "followed": True,
    },
    "raw_companies": {"followed": True},
    "raw_funds": {"followed": True},
    "fetch_progress": {"key": ["fetch_date"]},
    "financial_fetch_progress": {"key": ["doc_id"]},
    "rejected_files": {"key": ["table_name", "file_id"]},
    "error_replies": {"key": ["reply_id"]},
    "mart_business_results": {"key": ["doc_id"]},
}

# If this marker file exists, the store partitions its listings by fetch date.
_BY_DAY_PATH = "raw_documents/by_day"


class Store:
    """A directory of tables: raw sources, ledgers, marts and tables maintained by streaming jobs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.own_paths = files.CreatedPaths()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, create_scratch_path(spark, "store"))

    def table(self, name: str) -> Table:
        """Return a standard table by name."""
        is_partitioned = name == "raw_documents" and files.exists(
            self.spark, f"{self.root}/{_BY_DAY_PATH}"
        )
        partition_by = ["fetch_date"] if is_partitioned else []
        return self.own_table(
            name,
            STORED_SCHEMAS[name],
            partition_by=partition_by,
            **_TABLE_LAYOUTS.get(name, {}),
        )

    def keep_listings_by_day(self) -> None:
        """Partition the listings by fetch date to enable partition pruning. Must be called on a new store.

        This helps once a day's listings fill a file. At lower volumes, the many small files slow down every build.
        """
        if self.table("raw_documents").exists():
            raise ValueError(
                f"{self.root} already holds listings; import them into a new store"
            )
        files.create_marker(self.spark, f"{self.root}/{_BY_DAY_PATH}")

    def own_table(self, name: str, schema: StructType, **layout: Any) -> Table:
        """Return a job-specific table stored alongside the standard ones; ``layout`` is forwarded to ``Table``."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            own_paths=self.own_paths,
            **layout,
        )

    def read(self, name: str) -> DataFrame:
        """Read a standard table, returning an empty DataFrame if it does not exist yet."""
        return self.table(name).read()

    def release(
        self, staged_loads: Iterable[tuple[Table, Load]], metadata: str
    ) -> None:
        """Atomically commit staged loads across tables by writing one release file containing ``metadata``."""
        releases_dir = f"{self.root}/{RELEASES}"
        # The random suffix stops a later release with the same number from committing an interrupted one.
        name = f"{len(files.list_names(self.spark, releases_dir)) + 1:08d}-{uuid4().hex[:12]}"
        for table, load in staged_loads:
            table.commit(load, release=name)
        files.write_text(self.spark, f"{releases_dir}/{name}", metadata)

    def create_missing(self) -> None:
        """Create each missing source table and ledger as an empty table with its schema."""
        missing_tables = [
            table for table in map(self.table, SOURCE_TABLES) if not table.exists()
        ]
        run_concurrently(
            self.spark,
            [
                partial(
                    table.overwrite, create_empty_dataframe(self.spark, table.schema)
                )
                for table in missing_tables
            ],
        )
