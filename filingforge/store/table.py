"""A Parquet table that is updated by adding immutable loads instead of overwriting files.

Overwriting plain Parquet is not atomic, and replacing a thousand filings would rewrite nearly every file
of a large table. Each change is therefore written to its own numbered directory and then committed with a
marker file. The marker lists the numbers of the loads that are active as of that commit, newest first::

    raw_financial_facts/
        00000001/rows/           00000001.full       full snapshot of the table
        00000002/{rows,keys}/    00000002.replace    replaces all earlier rows for the listed keys
        00000003/rows/           00000003.upsert     replaces all earlier rows for the keys in its rows
        00000004/rows/           00000004.append     contains only new keys, so it replaces nothing
        00000005/rows/                               interrupted or never released, so ignored
        00000006/{rows,keys}/    00000006.merge      supersedes several small loads, which its marker omits

A table supports one writer at a time and any number of concurrent readers.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from filingforge.operators.lookup import (
    broadcast_limit,
    fits_broadcast,
    key_sizes,
    lookup_join,
)
from filingforge.schemas import BIGINT, INT, build_schema
from filingforge.session import run_concurrently
from filingforge.store import files

MAX_ROWS_PER_FILE = 5_000_000

# An indexed table automatically merges loads below this size into files of about this many rows.
SMALL_LOAD_BYTES = 2**27
MERGED_FILE_ROWS = 2_000_000

# Sibling directory of the tables. Each file in it atomically commits loads across several tables.
RELEASES = "releases"

_LOAD, _REPLACED_BY = "_load", "_replaced_by"
_KEY_PART_BY_LOAD_KIND = {"replace": "keys", "merge": "keys", "upsert": "rows"}


class Load(NamedTuple):
    number: int
    kind: str


class Changes(NamedTuple):
    """The ``keys`` written or deleted by a set of loads, each with its ``row_count``, and their current ``rows``."""

    keys: DataFrame
    rows: DataFrame


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    return spark.range(1).limit(0).to(schema)


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as a sequence of loads under ``path``.

    Attributes:
        key: non-null columns that identify the rows to replace. Without a key, only full overwrites are supported.
        spread: columns that vary within a key, used for salting when a key can have many rows.
        partition_by: partition columns within each load.
        max_loads: number of loads after which the table is compacted or, if indexed, its small loads are merged.
            ``None`` leaves this maintenance to be run manually.
        indexed: enable for tables too large to shuffle on read. Each load stores an ``index`` of its keys and row
            counts, so a later load can list only the keys it actually replaces without scanning any rows. The table
            is compacted as soon as the replaced keys are too large to broadcast.
        followed: enable for tables read by SQL views that must pick up new loads; see ``as_query``.
        own_paths: tracks the paths written through this instance.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    spread: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    max_loads: int | None = 32
    indexed: bool = False
    followed: bool = False
    own_paths: files.CreatedPaths = field(default_factory=files.CreatedPaths)

    def loads(self) -> list[Load]:
        """Return the active committed loads, oldest first."""
        markers = [name.split(".") for name in self._entries() if "." in name]
        has_release_markers = any(release for _, _, *release in markers)
        committed_releases = (
            files.list_names(self.spark, f"{self.path.rpartition('/')[0]}/{RELEASES}")
            if has_release_markers
            else []
        )
        loads = sorted(
            Load(int(number), kind)
            for number, kind, *release in markers
            if set(release) <= set(committed_releases)
        )
        base_load = max(
            (load for load in loads if load.kind in ("full", "merge")),
            default=Load(0, "full"),
        )
        retained_numbers = (
            json.loads(files.read_text(self.spark, self._marker(base_load)))
            if base_load.kind == "merge"
            else []
        )
        return [
            load
            for load in loads
            if load.number >= base_load.number or load.number in retained_numbers
        ]

    def exists(self) -> bool:
        """Return whether any load has been committed, even an empty one."""
        return bool(self.loads())

    def folder(self, load: Load, part: str = "rows") -> str:
        return f"{self.path}/{load.number:08d}/{part}"

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        loads = self.loads()
        return self._unreplaced(
            list(map(self.folder, loads)), self.schema, loads, self.spread or self.key
        )

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a single load, whether or not it is committed."""
        return self.spark.read.schema(self.schema).parquet(self.folder(load))

    def key_sizes(self) -> DataFrame:
        """Return the current ``row_count`` for each key. An indexed table reads only its index."""
        if not self.indexed:
            return key_sizes(self.read(), self.key)
        return self._index(self.loads()).filter("row_count > 0")

    def changes_since(self, load_number: int) -> Changes:
        """Return the changes to an indexed table after ``load_number``, without scanning earlier loads.

        Keys that a merge only moved are reported as written. Full loads are unsupported, as they record no deletes.
        """
        newer_loads = [load for load in self.loads() if load.number > load_number]
        if not self.indexed or any(load.kind == "full" for load in newer_loads):
            raise ValueError(
                f"{self.path} keeps no record of its changes since load {load_number}"
            )
        replaced_keys = (
            self._replaced(newer_loads)
            .filter(col(_REPLACED_BY) > load_number)
            .selectExpr(*self.key, "0L AS row_count")
        )
        keys = (
            self._index(newer_loads)
            .union(replaced_keys)
            .groupBy(*self.key)
            .agg(F.sum("row_count").alias("row_count"))
        )
        rows = self._unreplaced(
            list(map(self.folder, newer_loads)),
            self.schema,
            newer_loads,
            self.spread or self.key,
        )
        return Changes(keys, rows)

    def as_query(self) -> str:
        """Build a Spark SQL equivalent of ``read`` for clients without this class. Requires at least one load.

        Each execution resolves the active loads from the latest marker. Spark lists the markers first, so every load
        they reference is complete. Parquet statistics let it skip rows written before the last full load.
        """
        if not self.followed:
            raise ValueError(f"{self.path} is not laid out to be followed")
        root = files.qualify_path(self.spark, self.path)
        marker_glob = "[0-9]*.*"
        head_cte = f"WITH head AS (SELECT max(from_json(value, 'ARRAY<INT>')) AS loads FROM text.`{root}/{marker_glob}`)"

        def build_active_part_query(part: str, load_number_expr: str) -> str:
            source_sql = f"parquet.`{root}/*/{part}` WITH ('ignoreInvalidPartitionPaths' = 'true')"
            return f"SELECT * FROM {source_sql} WHERE array_contains((SELECT loads FROM head), {load_number_expr})"

        # Spark would merge a plain array_min into the other subquery, preventing predicate pushdown to Parquet.
        min_load_sql = (
            "(SELECT min(number) FROM head LATERAL VIEW explode(loads) AS number)"
        )
        rows = f"{build_active_part_query('rows', _LOAD)} AND {_LOAD} >= {min_load_sql}"
        partition_casts = {
            x: f"CAST({x} AS {self.schema[x].dataType.simpleString()}) AS {x}"
            for x in self.partition_by
        }
        # An indexed table's active replaced keys fit in a broadcast, but Spark's estimate includes superseded loads.
        hint = (
            "/*+ BROADCAST(k) */"
            if self.indexed and broadcast_limit(self.spark) >= 0
            else ""
        )
        query = f"{head_cte} SELECT {hint} {', '.join(partition_casts.get(x, x) for x in self.schema.names)} FROM ({rows}) r"
        self._write_blanks()
        if not self.key:
            return query
        keys = build_active_part_query(
            "keys", "try_cast(split_part(_metadata.file_path, '/', -3) AS INT)"
        )
        join_condition = " AND ".join(
            [f"k.{_LOAD} > r.{_LOAD}", *(f"k.{name} = r.{name}" for name in self.key)]
        )
        return f"{query} ANTI JOIN ({keys}) k ON {join_condition}"

    def location(self) -> str:
        """Compact the table if needed and return the path of its single plain Parquet directory."""
        self.compact()
        return files.qualify_path(self.spark, self.folder(self.loads()[0]))

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self.commit(self.draft(rows))

    def draft(self, rows: DataFrame) -> Load:
        """Stage a full overwrite. It is not visible to readers until committed."""
        output_rows = (
            rows.hint("rebalance", *self.partition_by)
            if self.key and self.partition_by
            else rows
        )
        return self._write("full", rows=self._conform(output_rows))

    def replace(self, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace the stored rows for ``keys`` with ``rows`` and return the rows as written.

        Keys without rows are deleted, and ``rows`` must not contain any other keys. If ``keys`` has a ``row_count``
        column, an indexed table uses it instead of counting the rows.
        """
        parts = {"rows": self._conform(rows), "keys": keys.select(*self.key)}
        if self.indexed:
            parts["keys"] = parts["keys"].join(
                self._stored_keys(), list(self.key), "left_semi"
            )
            if "row_count" in keys.columns:
                parts["index"] = keys.selectExpr(
                    *self.key, "bigint(row_count) AS row_count"
                )
        return self._add(self._write("replace", **parts))

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all stored rows that have the same keys."""
        if self.followed:
            self.replace(rows.select(*self.key).distinct(), rows)
        else:
            self._add(self._write("upsert", rows=self._conform(rows)))

    def compact(self) -> None:
        """Compact the active loads into one, so readers avoid a join and many small files."""
        if len(self.loads()) > 1:
            self.overwrite(self.read())

    def merge(
        self, source_loads: Sequence[Load], rows_per_file: int = MERGED_FILE_ROWS
    ) -> None:
        """Merge ``source_loads`` into one load, leaving the other loads and the table contents unchanged.

        The file count never increases. Files are evenly sized, with at least ``rows_per_file`` rows unless there is
        only one. Each replaced key keeps the number of the load that replaced it, so it masks exactly the same rows.
        """
        paths = list(map(self.folder, source_loads))
        rows = self._unreplaced(
            paths, self.schema, self.loads(), self.spread or self.key
        )
        file_count = max(
            1,
            min(rows.count() // rows_per_file, len(self._numbered(paths).inputFiles())),
        )
        sorted_rows = rows.repartition(file_count).sortWithinPartitions(
            *self.key, *self.spread
        )
        keys = (
            self._replaced(source_loads)
            .withColumnRenamed(_REPLACED_BY, _LOAD)
            .hint("rebalance")
        )
        self.commit(
            self._write("merge", rows=sorted_rows, keys=keys), merged=source_loads
        )

    def claim(self, kind: str = "full") -> Load:
        """Reserve the next load number. A concurrent writer with the same number fails here, before writing data."""
        load = Load(
            max((int(name.partition(".")[0]) for name in self._entries()), default=0)
            + 1,
            kind,
        )
        files.create_marker(self.spark, self.folder(load, "_claimed"))
        self.own_paths.add(self.folder(load, "").rstrip("/"))
        return load

    def commit(
        self, load: Load, release: str | None = None, merged: Sequence[Load] = ()
    ) -> None:
        """Commit a written load. If ``release`` is given, it becomes visible once that file exists in ``RELEASES``."""
        retained_numbers = (
            []
            if load.kind == "full"
            else [x.number for x in reversed(self.loads()) if x not in merged]
        )
        marker = ".".join(filter(None, [self._marker(load), release]))
        files.write_text(
            self.spark, marker, json.dumps([load.number, *retained_numbers])
        )
        self.own_paths.add(marker)

    def unused_paths(self) -> list[str]:
        """Return the directories and markers of superseded, merged or interrupted loads."""
        active_numbers = {load.number for load in self.loads()}
        latest_number = max(active_numbers, default=0)
        number_by_entry = {
            name: int(name.partition(".")[0]) for name in sorted(self._entries())
        }
        return [
            f"{self.path}/{name}"
            for name, number in number_by_entry.items()
            if number < latest_number and number not in active_numbers
        ]

    def _conform(self, rows: DataFrame) -> DataFrame:
        missing_columns = set(self.schema.names) - set(rows.columns)
        if missing_columns:
            raise ValueError(
                f"rows for {self.path} lack the columns {sorted(missing_columns)}"
            )
        return rows.to(self.schema)

    def _write(self, kind: str, **parts: DataFrame) -> Load:
        if kind != "full" and not self.key:
            raise ValueError(f"{self.path} has no key and can only be replaced whole")
        load, omit_load_number = self.claim(kind), kind == "full" and not self.followed

        def write_part(part: str, rows: DataFrame) -> None:
            nonlocal kind
            output_rows = (
                rows
                if omit_load_number or _LOAD in rows.columns
                else rows.withColumn(_LOAD, lit(load.number))
            )
            writer = output_rows.write.option(
                "maxRecordsPerFile", 0 if load.kind == "merge" else MAX_ROWS_PER_FILE
            )
            writer.partitionBy(*self.partition_by if part == "rows" else ()).parquet(
                self.folder(load, part)
            )
            if self.indexed and part == "rows" and "index" not in parts:
                write_part("index", key_sizes(self.read_load(load), self.key))
            if self.indexed and (load.kind, part) == ("replace", "keys"):
                kind = (
                    "append"
                    if self._numbered([self.folder(load, part)]).isEmpty()
                    else kind
                )

        run_concurrently(
            self.spark, [partial(write_part, *part) for part in parts.items()]
        )
        return load._replace(kind=kind)

    def _write_blanks(self) -> None:
        """Write empty placeholder files for parts that may have none, since SQL fails on a glob with no matches."""
        empty_df = create_empty_dataframe(
            self.spark, self._numbered_schema(self.schema)
        )
        if self.key:
            empty_df.select(*self.key, _LOAD).write.parquet(
                f"{self.path}/blank/keys", "ignore"
            )
        if self.partition_by:
            null_partition = "/".join(
                f"{name}=__HIVE_DEFAULT_PARTITION__" for name in self.partition_by
            )
            empty_df.drop(*self.partition_by).write.parquet(
                f"{self.path}/blank/rows/{null_partition}", "ignore"
            )

    def _add(self, load: Load) -> DataFrame:
        """Commit an incremental load, then compact or merge to limit the number of loads and replaced keys."""
        self.commit(load)
        loads = self.loads()
        if not self.indexed:
            if self.max_loads is not None and len(loads) > self.max_loads:
                self.compact()
        elif broadcast_limit(self.spark) >= 0 and not fits_broadcast(
            self._replaced(loads[1:])
        ):
            self.compact()
        elif self.max_loads is not None:
            last_merge_index = max(
                (i for i, x in enumerate(loads) if x.kind == "merge"), default=0
            )
            if len(loads[last_merge_index + 1 :]) % self.max_loads == 0:
                small_loads = [
                    x
                    for x in loads[1:]
                    if files.size_in_bytes(self.spark, self.folder(x))
                    < SMALL_LOAD_BYTES
                ]
                if len(small_loads) > 1:
                    self.merge(small_loads)
        return self.read_load(load)

    def _unreplaced(
        self,
        paths: list[str],
        schema: StructType,
        loads: list[Load],
        salt_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read ``paths``, excluding rows whose key was replaced by a later load in ``loads``."""
        if not any(load.kind in _KEY_PART_BY_LOAD_KIND for load in loads[1:]):
            return self._scan(paths, schema)
        rows = self._numbered(paths, schema)
        is_superseded = col(_REPLACED_BY) > coalesce(_LOAD, lit(0))
        replaced_keys = self._replaced(loads[1:])
        return lookup_join(
            rows,
            replaced_keys,
            self.key,
            "left_anti",
            spread=salt_columns,
            where=is_superseded,
        ).drop(_LOAD)

    def _numbered_schema(self, schema: StructType | None = None) -> StructType:
        return StructType(
            [
                *(schema or (self.schema[name] for name in self.key)),
                *build_schema(**{_LOAD: INT}),
            ]
        )

    def _numbered(
        self, paths: list[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the load number and the ``schema`` columns (by default the key columns) from ``paths``."""
        return self._scan(paths, self._numbered_schema(schema))

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_dataframe(self.spark, schema)
        # Partition discovery supports only one root directory per scan.
        path_groups = [[path] for path in paths] if self.partition_by else [paths]
        return reduce(
            DataFrame.unionByName,
            [self.spark.read.schema(schema).parquet(*group) for group in path_groups],
        )

    def _replaced(self, loads: Sequence[Load]) -> DataFrame:
        """Return each key replaced by any of ``loads``, with the number of the latest load that replaced it."""
        paths = [
            self.folder(load, _KEY_PART_BY_LOAD_KIND[load.kind])
            for load in loads
            if load.kind in _KEY_PART_BY_LOAD_KIND
        ]
        return (
            self._numbered(paths)
            .groupBy(*self.key)
            .agg(F.max(_LOAD).alias(_REPLACED_BY))
        )

    def _index(self, loads: list[Load]) -> DataFrame:
        schema = StructType(
            [*(self.schema[name] for name in self.key), *build_schema(row_count=BIGINT)]
        )
        return self._unreplaced(
            [self.folder(load, "index") for load in loads], schema, loads
        )

    def _stored_keys(self) -> DataFrame:
        return (
            self._numbered([self.folder(load, "index") for load in self.loads()])
            .drop(_LOAD)
            .distinct()
        )

    def _marker(self, load: Load) -> str:
        return f"{self.path}/{load.number:08d}.{load.kind}"

    def _entries(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]
