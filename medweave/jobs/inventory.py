"""Maintain an inventory of the document store to detect external changes between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.documents import extract_device_id
from medweave.sources.listing import MANIFEST_DIR, list_files
from medweave.sources.paths import require_path
from medweave.sources.scratch import release
from medweave.sources.shards import deduplicate_files_by_name
from medweave.sources.tables import save_table
from medweave.sources.versions import current_version_path


def compare_inventories(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return every ``object_name`` in either inventory with its ``change`` type and current metadata.

    A file is ``changed`` if its ``size_bytes``, ``modified`` or ``fault`` differs, so same-size rewrites are detected.
    """
    metadata = F.struct("size_bytes", "modified", "fault")
    before, after = F.col("before"), F.col("after")
    change = (
        F.when(after.isNull(), "removed")
        .when(before.isNull(), "added")
        .when(before == after, "unchanged")
        .otherwise("changed")
    )
    joined = previous.select("object_name", metadata.alias("before")).join(
        current.select("object_name", metadata.alias("after")), "object_name", "full"
    )
    collected_id = F.when(
        after.isNotNull(), extract_device_id(F.col("object_name"))
    ).alias("collected_id")
    return joined.select("object_name", change.alias("change"), "after.*", collected_id)


def sync_inventory(spark: SparkSession, store: str) -> DataFrame:
    """List the entire store, diff it against the previous inventory, then save and return the new inventory.

    Names, sizes and modification times are read directly from the store, with one task per directory or shard.
    Inaccessible files have a ``fault`` and no size. Files added during a run appear by the next run at the latest,
    and ``removed`` files are reported once. ``collected_id`` is the device ID of a document that still exists. Each
    inventory is retained as a version of the ``_manifest/inventory`` table, providing a history of the store.
    """
    require_path(spark, store)
    listing = list_files(spark, store)
    manifest_dir = f"{store}/{MANIFEST_DIR}"
    current = deduplicate_files_by_name(listing).withColumnsRenamed(
        {"name": "object_name", "size": "size_bytes"}
    )
    previous_path = current_version_path(spark, f"{manifest_dir}/inventory")
    previous = (
        spark.read.parquet(previous_path).filter("change != 'removed'")
        if previous_path
        else current.limit(0)
    )
    inventory = save_table(
        compare_inventories(previous, current), manifest_dir, "inventory"
    )
    release(listing)
    return inventory
