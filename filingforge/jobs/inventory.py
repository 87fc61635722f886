"""Build a file manifest of a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index

from filingforge.schemas import BIGINT, build_schema
from filingforge.sources.walk import list_files_recursive
from filingforge.store import files
from filingforge.store.layout import Store

MANIFEST_SCHEMA = build_schema(["path", "table_name"], size_bytes=BIGINT)


def write_manifest(store: Store, landing_folder: str) -> DataFrame:
    """Overwrite the store's ``landing_manifest`` with a recursive listing of ``landing_folder`` and return it.

    ``path`` is relative to that folder, and ``table_name`` is its first segment, the download type. Files are not
    opened, so empty, unreadable and superseded ones are included. Listing runs on the executors; see ``sources.walk``.
    """
    store_prefix, landing_prefix = (
        f"{files.qualify_path(store.spark, path)}/"
        for path in (store.root, landing_folder)
    )
    if store_prefix.startswith(landing_prefix):
        raise ValueError(
            "the store lies within the landing folder, so the manifest would list itself"
        )
    table = store.own_table("landing_manifest", MANIFEST_SCHEMA)
    manifest_df = list_files_recursive(store.spark, landing_folder).withColumn(
        "table_name", substring_index("path", "/", 1)
    )
    table.overwrite(manifest_df.hint("rebalance"))
    return table.read()
