"""Publish and read a bucketed copy of the facts, optimized for access by filing.

The copy is bucketed and sorted by the salted key ``slice_key``: the filing's id plus a salt. Most filings have one
salt value, while large ones are spread over many to prevent bucket skew. A join to the filings therefore does not
shuffle the facts, and a lookup of a few filings reads only their buckets. Within a file, the sort order and a Bloom
filter on ``doc_id`` let Parquet skip all other row groups, even for queries that do not use the salted key.

Loads never modify the buckets, since a thousand filings would rewrite all of them. A copy of the store's own facts
records the last load it includes, and readers take any filings loaded after that from the source table instead.
"""

import hashlib
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from filingforge.catalog import FACT_FILING_COLUMNS, PUBLISHED_TABLES
from filingforge.jobs.definitions import to_sql_literal
from filingforge.jobs.loading import replace_rows
from filingforge.models.documents import latest_listings
from filingforge.models.facts import with_numeric_value
from filingforge.operators.lookup import (
    key_sizes,
    lookup_join,
    rows_per_slice,
    suits_hash_join,
)
from filingforge.schemas import BIGINT, RAW_SCHEMAS, build_schema
from filingforge.session import materialize, run_concurrently
from filingforge.sources.archives import read_archives
from filingforge.sources.tables import (
    SourceError,
    read_filing_sizes,
    read_table,
    working_copy,
)
from filingforge.store import files
from filingforge.store.layout import Store
from filingforge.store.table import Changes, Load, Table

logger = logging.getLogger(__name__)

COPY_SCHEMA = StructType(
    [*RAW_SCHEMAS["raw_financial_facts"], *build_schema(["slice_key"])]
)

# Maximum number of salted keys pushed down to the scan. A larger lookup would prune little, so it reads all buckets.
MAX_PUSHDOWN_SALTED_KEYS = 2_000

_SALTED_FILINGS_SCHEMA = build_schema(["doc_id"], row_count=BIGINT, slices=BIGINT)
_FILINGS_PER_BLOOM_FILTER = 10_000
_SOURCE_LOAD_KEY = "source_load"


class BucketLayout(NamedTuple):
    """Bucket and row group sizing for the bucketed copy.

    Attributes:
        bucket_rows: target number of rows per bucket. Files are capped at twice this number.
        min_buckets: minimum number of buckets, regardless of table size.
        row_group_bytes: Parquet row group size, which sets the granularity of data skipping.
    """

    bucket_rows: int = 2_000_000
    min_buckets: int = 16
    row_group_bytes: int = 2**23


class BucketedFacts(NamedTuple):
    """The bucketed copy of the facts, with its salting metadata and later changes.

    Attributes:
        facts: the bucketed rows.
        split_filings: the filings with more than one salt value, with the number of salts in ``slices``.
        changes: the filings loaded after the copy was published, if any. Their rows in ``facts`` are stale.
    """

    facts: DataFrame
    split_filings: DataFrame
    changes: Changes | None = None


def copy_table(store: Store) -> Table:
    """Return the bucketed table. Each copy is a new load, so readers see the previous one until it is committed."""
    return store.own_table("facts_by_filing", COPY_SCHEMA)


def refresh_fact_buckets(
    store: Store,
    max_stale_fraction: float | None = None,
    layout: BucketLayout = BucketLayout(),
) -> BucketedFacts:
    """Publish a bucketed copy of the store's own facts. Reads of the copy also reflect later loads.

    Args:
        max_stale_fraction: reuse the existing copy unless more than this fraction of all facts has been loaded since
            it was published. The check reads only the index, so it is cheap to run daily. ``None`` always rebuilds.
    """
    source_table = store.table("raw_financial_facts")
    table = copy_table(store)
    loads = source_table.loads()
    last_copied_load = _get_source_load(table, table.loads())
    if (
        max_stale_fraction is not None
        and last_copied_load is not None
        and loads[0].number <= last_copied_load
    ):
        if _sum_row_counts(
            source_table.changes_since(last_copied_load).keys
        ) <= max_stale_fraction * _sum_row_counts(source_table.key_sizes()):
            return read_bucketed_facts(store)
    # Loads are listed before this read. One committed in between is in both the copy and its changes, which is safe.
    raw_facts = read_table(store.spark, store.root, "raw_financial_facts")
    source_load = loads[-1].number if loads else None
    return publish_bucketed_facts(
        store,
        raw_facts,
        read_filing_sizes(store.spark, store.root),
        layout,
        source_load,
    )


def publish_bucketed_facts(
    store: Store,
    raw_facts: DataFrame,
    filing_sizes: DataFrame | None = None,
    layout: BucketLayout = BucketLayout(),
    source_load: int | None = None,
) -> BucketedFacts:
    """Replace the store's bucketed copy with ``raw_facts``, using a single shuffle of the facts.

    Spark keeps bucketing metadata only in its catalog, so the copy has a ``definition.sql`` script that registers it.

    Args:
        filing_sizes: precomputed ``row_count`` per ``doc_id``, if available, to avoid counting the facts.
        source_load: the last load of the store's fact table included in ``raw_facts``. If omitted, the copy is a
            static snapshot that ignores later loads.
    """
    spark, table = store.spark, copy_table(store)
    previous_loads = table.loads()
    load = table.claim()
    sizes_df = (
        materialize(key_sizes(raw_facts, ["doc_id"]))
        if filing_sizes is None
        else filing_sizes
    )
    num_salts = ceil(col("row_count") / rows_per_slice(spark))
    sizes_df.withColumn("slices", num_salts).filter("slices > 1").write.parquet(
        table.folder(load, "slices")
    )
    target_buckets = max(
        layout.min_buckets, _sum_row_counts(sizes_df) // layout.bucket_rows + 1
    )
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )

    salted_filings_df = _read_salted_filings(table, load)
    salt = pmod(
        xxhash64("csv_type", "row_seq", "element_id", "context_id"),
        coalesce("slices", lit(1)),
    )
    joined_df = lookup_join(
        raw_facts,
        salted_filings_df,
        "doc_id",
        spread="row_seq",
        sizes=salted_filings_df,
    )
    salted_facts_df = joined_df.withColumn("slice_key", _build_salted_key(salt)).to(
        COPY_SCHEMA
    )
    table_name = _get_catalog_name(table, load)
    location = files.qualify_path(spark, table.folder(load))
    options = {
        "path": location,
        "maxRecordsPerFile": 2 * layout.bucket_rows,
        "parquet.block.size": layout.row_group_bytes,
        "parquet.bloom.filter.enabled#doc_id": True,
        "parquet.bloom.filter.expected.ndv#doc_id": _FILINGS_PER_BLOOM_FILTER,
        # Parquet omits the Bloom filter for dictionary-encoded column chunks.
        "parquet.enable.dictionary#doc_id": False,
    }
    # Repartitioning and bucketing use the same hash function, so each task writes exactly one bucket.
    writer = (
        salted_facts_df.repartition(num_buckets, "slice_key")
        .write.format("parquet")
        .options(**options)
    )
    writer.bucketBy(num_buckets, "slice_key").sortBy("slice_key").saveAsTable(
        table_name
    )

    bucket_clause = f"CLUSTERED BY (slice_key) SORTED BY (slice_key) INTO {num_buckets} BUCKETS LOCATION {to_sql_literal(location)}"
    ddl = f"CREATE TABLE IF NOT EXISTS {table_name} ({COPY_SCHEMA.toDDL()}) USING parquet {bucket_clause};\n"
    files.write_text(spark, table.folder(load, "definition.sql"), ddl)
    if source_load is not None:
        files.write_text(spark, table.folder(load, _SOURCE_LOAD_KEY), str(source_load))
    table.commit(load)
    for previous_load in previous_loads:
        # The table is external, so dropping it keeps its files available to running queries.
        spark.sql(f"DROP TABLE IF EXISTS {_get_catalog_name(table, previous_load)}")
    return read_bucketed_facts(store)


def read_bucketed_facts(store: Store) -> BucketedFacts:
    """Return the current bucketed copy and the ``changes`` since it was published, even by another application.

    If the store's facts have since been fully rewritten, all of them count as changed: queries are correct but slow.
    """
    table = copy_table(store)
    if not table.exists():
        raise SourceError(f"{store.root} has no copy of the facts by filing yet")
    (load,) = table.loads()
    store.spark.sql(files.read_text(store.spark, table.folder(load, "definition.sql")))
    bucketed = BucketedFacts(
        store.spark.table(_get_catalog_name(table, load)),
        _read_salted_filings(table, load),
    )

    source_table = store.table("raw_financial_facts")
    last_copied_load = _get_source_load(table, [load])
    loads = source_table.loads()
    if last_copied_load is None or loads[-1].number == last_copied_load:
        return bucketed
    if loads[0].number <= last_copied_load:
        return bucketed._replace(changes=source_table.changes_since(last_copied_load))
    logger.warning(
        "%s was rewritten after its copy was made; arrange it again", source_table.path
    )
    return bucketed._replace(
        facts=bucketed.facts.limit(0),
        changes=Changes(source_table.key_sizes(), source_table.read()),
    )


def stage_bucketed_facts(
    bucketed: BucketedFacts, raw_documents: DataFrame
) -> DataFrame:
    """Return the same rows as ``stage_facts`` without shuffling bucketed facts. Filings are shuffled once per salt."""
    filings_df = latest_listings(raw_documents, FACT_FILING_COLUMNS)
    return _join_current_facts(
        bucketed, filings_df, _explode_salted_keys(bucketed, filings_df), "left"
    )


def lookup_company_facts(
    bucketed: BucketedFacts,
    raw_documents: DataFrame,
    sec_codes: Sequence[str],
    max_named: int = MAX_PUSHDOWN_SALTED_KEYS,
) -> DataFrame:
    """Return the staged facts of all filings whose latest listing has one of ``sec_codes``, with no size limit."""
    matches_sec_code = col("sec_code").isin(list(sec_codes))
    listings_df = raw_documents.join(
        raw_documents.filter(matches_sec_code).select("doc_id"), "doc_id", "left_semi"
    )
    exploded_filings_df = materialize(
        _explode_salted_keys(
            bucketed,
            latest_listings(listings_df, FACT_FILING_COLUMNS).filter(matches_sec_code),
        )
    )
    pushdown_keys = exploded_filings_df.select("slice_key", "doc_id").take(
        max_named + 1
    )
    if len(pushdown_keys) <= max_named:
        bucket_filter, row_group_filter = (
            col(column).isin(sorted({row[column] for row in pushdown_keys}))
            for column in ("slice_key", "doc_id")
        )
        changes = bucketed.changes and Changes(
            *(df.filter(row_group_filter) for df in bucketed.changes)
        )
        bucketed = bucketed._replace(
            facts=bucketed.facts.filter(bucket_filter & row_group_filter),
            changes=changes,
        )
    filings_df = exploded_filings_df.filter(
        col("slice_key") == _build_salted_key(lit(0))
    ).drop("slice_key")
    return _join_current_facts(bucketed, filings_df, exploded_filings_df, "inner")


def _build_salted_key(salt: Column) -> Column:
    return concat_ws("#", "doc_id", salt)


def _explode_salted_keys(bucketed: BucketedFacts, filings_df: DataFrame) -> DataFrame:
    salts = explode(sequence(lit(0), coalesce("slices", lit(1)) - 1))
    exploded_df = filings_df.join(bucketed.split_filings, "doc_id", "left").select(
        *filings_df.columns, salts.alias("number")
    )
    return exploded_df.select(
        *filings_df.columns, _build_salted_key(col("number")).alias("slice_key")
    )


def _join_current_facts(
    bucketed: BucketedFacts,
    filings_df: DataFrame,
    exploded_filings_df: DataFrame,
    how: str,
) -> DataFrame:
    """Join the still-current bucketed facts to ``exploded_filings_df`` and the newly loaded facts to ``filings_df``."""
    use_hash_join = suits_hash_join(filings_df)

    def join_on_salted_key(
        facts_df: DataFrame, lookup_df: DataFrame, join_type: str
    ) -> DataFrame:
        # Spark ignores the buckets' sort order, so a sort-merge join would sort all the facts again.
        return facts_df.join(
            (lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df).drop(
                "doc_id"
            ),
            "slice_key",
            join_type,
        )

    if bucketed.changes:
        changed_keys_df, new_facts_df = bucketed.changes
        # Anti-join on the bucket key so that removing stale rows does not shuffle the facts either.
        unchanged_facts_df = join_on_salted_key(
            bucketed.facts,
            _explode_salted_keys(bucketed, changed_keys_df.select("doc_id")),
            "left_anti",
        )
        new_joined_df = lookup_join(
            new_facts_df,
            filings_df,
            "doc_id",
            how,
            spread="row_seq",
            sizes=changed_keys_df,
            hashed=use_hash_join,
        )
        joined_df = (
            join_on_salted_key(unchanged_facts_df, exploded_filings_df, how)
            .drop("slice_key")
            .unionByName(new_joined_df)
        )
    else:
        joined_df = join_on_salted_key(bucketed.facts, exploded_filings_df, how)
    return with_numeric_value(joined_df).to(
        PUBLISHED_TABLES["stg_financial_facts"].schema
    )


def _sum_row_counts(sizes_df: DataFrame) -> int:
    return sizes_df.agg(F.sum("row_count")).first()[0] or 0


def _get_source_load(table: Table, loads: Sequence[Load]) -> int | None:
    """Return the last source load included in the copy in ``loads``, or ``None`` for a snapshot or a missing copy."""
    if loads and files.exists(
        table.spark, path := table.folder(loads[-1], _SOURCE_LOAD_KEY)
    ):
        return int(files.read_text(table.spark, path))
    return None


def _read_salted_filings(table: Table, load: Load) -> DataFrame:
    return table.spark.read.schema(_SALTED_FILINGS_SCHEMA).parquet(
        table.folder(load, "slices")
    )


def _get_catalog_name(table: Table, load: Load) -> str:
    digest = hashlib.sha256(
        files.qualify_path(table.spark, table.folder(load)).encode()
    ).hexdigest()
    return f"facts_by_filing_{digest[:16]}"


def _publish_scratch_copy(spark: SparkSession, folder: str) -> BucketedFacts:
    raw_facts = read_table(spark, folder, "raw_financial_facts", verify=True)
    return publish_bucketed_facts(
        Store.scratch(spark), raw_facts, read_filing_sizes(spark, folder)
    )


def bucketed_staged_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bucketed facts and add their filing keys with a join that does not shuffle the facts."""
    return stage_bucketed_facts(
        _publish_scratch_copy(spark, folder), read_table(spark, folder, "raw_documents")
    )


def refreshed_bucketed_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bucketed facts, load the landed archives, then stage the current facts without rebucketing."""

    def create_bucketed_store() -> Store:
        store = working_copy(spark, folder, "raw_financial_facts")
        refresh_fact_buckets(store)
        return store

    store, archives = run_concurrently(
        spark,
        [
            create_bucketed_store,
            lambda: read_archives(read_table(spark, folder, "fact_archives")),
        ],
    )
    replace_rows(store, "raw_financial_facts", archives)
    return stage_bucketed_facts(
        read_bucketed_facts(store), read_table(spark, folder, "raw_documents")
    )


def company_fact_lookup(
    spark: SparkSession, folder: str, sec_codes: Sequence[str] = ("A0010", "A0020")
) -> DataFrame:
    """Publish the bucketed facts and look up all facts reported by the companies in ``sec_codes``."""
    return lookup_company_facts(
        _publish_scratch_copy(spark, folder),
        read_table(spark, folder, "raw_documents"),
        sec_codes,
    )
