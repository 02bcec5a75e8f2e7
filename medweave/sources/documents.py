"""Readers and writers for the document store (``raw/<device>.pdf``) and its folder of extracted texts.

Either folder may be flat or sharded (see ``shards``). An unreadable file yields a row with a ``fault`` and a null body.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.documents import (
    DOCUMENT_FOLDER,
    is_text_file,
    url_to_object_name,
)
from medweave.functions.text import byte_count
from medweave.operators.collection import get_collected_ids
from medweave.operators.skew import deduplicate_by_max, repartition_by_load
from medweave.sources.files import (
    decode_body_utf8,
    file_exists,
    read_files,
    write_files,
    write_files_lazily,
)
from medweave.sources.manifest import list_current_files
from medweave.sources.scratch import materialize_counted
from medweave.sources.shards import (
    ensure_shard_capacity,
    candidate_shard_paths,
    sharded_path,
)


def _places(spark: SparkSession, store: str) -> list[Column]:
    """Return the candidate paths for ``object_name``: the current shard layout first, then earlier layouts."""
    return candidate_shard_paths(
        spark, f"{store}/{DOCUMENT_FOLDER}", F.col("object_name")
    )


def list_documents(
    spark: SparkSession, store: str, folder: str = DOCUMENT_FOLDER, keep: bool = False
) -> DataFrame:
    """List ``(object_name, file_path, fault)`` for all files directly in a store folder, regardless of extension.

    Jobs allowed to write to the folder can set ``keep`` to persist the listing as its manifest.
    """
    files = list_current_files(spark, f"{store}/{folder}", keep).filter(
        ~F.col("name").contains("/")
    )
    prefixed_cols = (
        F.concat(F.lit(f"{folder}/"), column) for column in ("name", "file_path")
    )
    return files.select(*prefixed_cols, "fault").toDF(
        "object_name", "file_path", "fault"
    )


def list_stored_document_ids(spark: SparkSession, store: str) -> DataFrame:
    """Return the ``device`` ID of each collected document without opening any documents."""
    return get_collected_ids(list_documents(spark, store))


def filter_already_stored(documents: DataFrame, store: str) -> DataFrame:
    """Return the rows whose ``object_name`` exists in the store, using point lookups instead of a listing."""
    spark = documents.sparkSession
    candidate_paths = F.explode(F.array(*_places(spark, store)))
    candidates = repartition_by_load(documents, "object_name").withColumn(
        "place", candidate_paths
    )
    return (
        candidates.filter(file_exists(spark, store, F.col("place")))
        .drop("place")
        .distinct()
    )


def read_documents(documents: DataFrame, store: str) -> DataFrame:
    """Add each document's ``body``, read from ``file_path`` if set, else from the candidate paths for ``object_name``."""
    known_path = F.col("file_path") if "file_path" in documents.columns else F.lit(None)
    path_cols = {
        f"place_{i}": F.coalesce(known_path, path)
        for i, path in enumerate(_places(documents.sparkSession, store))
    }
    return read_files(documents.withColumns(path_cols), store, *path_cols).drop(
        "file_path", *path_cols
    )


def scan_documents(
    spark: SparkSession, store: str, folder: str = DOCUMENT_FOLDER
) -> DataFrame:
    """Read all files directly in a store folder as ``(object_name, body, fault)`` rows."""
    return read_documents(list_documents(spark, store, folder), store)


def write_documents(responses: DataFrame, store: str, *copies: str) -> DataFrame:
    """Write the body of each accepted classified response under its URL's base name and return the response log.

    The log replaces ``body`` with ``object_name`` and ``stored_bytes``, both null unless the outcome is
    ``ok``. Bodies are streamed to storage without a shuffle, so an interrupted job keeps what it has written.
    If two bodies share a name, the last write wins. ``copies`` names columns holding additional store paths
    for accepted bodies. If a batch fills the store's shards, the shard layout is expanded for the next batch.
    """
    spark = responses.sparkSession
    is_accepted = F.col("outcome") == "ok"
    documents = responses.withColumns(
        {
            "object_name": F.when(is_accepted, url_to_object_name(F.col("url"))),
            "stored_bytes": F.when(is_accepted, byte_count(F.col("body"))),
        }
        | {name: F.when(is_accepted, F.col(name)) for name in copies}
    )
    with_paths = documents.withColumn("place", _places(spark, store)[0])
    log, num_written = materialize_counted(
        write_files_lazily(with_paths, store, "place", *copies).drop("place"),
        is_accepted,
    )
    ensure_shard_capacity(spark, f"{store}/{DOCUMENT_FOLDER}", num_written)
    return log


def add_texts(conversions: DataFrame, folder: str) -> None:
    """Write each successful conversion's ``text`` to the file ``text_name`` in ``folder``, sharding if needed.

    Documents that differ only by extension share a text name and are deduplicated by greatest ``object_name``.
    ``conversions`` is evaluated twice, so pass a materialized DataFrame.
    """
    texts = conversions.filter("ok").select(
        "text_name", "object_name", F.col("text").alias("body")
    )
    shard_digits = ensure_shard_capacity(
        conversions.sparkSession, folder, texts.count()
    )
    files = repartition_by_load(
        deduplicate_by_max(texts, "text_name", "object_name"), "text_name"
    )
    write_files(
        files.withColumn("file_path", sharded_path(F.col("text_name"), shard_digits)),
        folder,
    )


def write_texts(conversions: DataFrame, folder: str) -> None:
    """Write texts with ``add_texts``, then update the folder's manifest."""
    add_texts(conversions, folder)
    list_current_files(conversions.sparkSession, folder, keep=True)


def scan_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``.txt`` files as ``(file_path, body, fault)`` rows. A missing folder yields no rows."""
    texts = read_files(
        list_current_files(spark, folder).filter(is_text_file(F.col("name"))), folder
    )
    return decode_body_utf8(texts).select(
        F.col("name").alias("file_path"), "body", "fault"
    )
