"""Download, conversion and citation mining jobs that turn registry releases into an edge list."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.documents import (
    PUBLIC_SITE,
    device_id_from_path,
    device_ids,
    text_name,
)
from medweave.operators.collection import (
    classify_responses,
    get_collected_ids,
    plan_downloads,
    work_counts,
)
from medweave.operators.conversion import extract_text
from medweave.operators.registry import DEFAULT_SINCE
from medweave.operators.skew import estimate_num_partitions
from medweave.sources.documents import (
    add_texts,
    list_documents,
    read_documents,
    scan_texts,
    write_documents,
    write_texts,
)
from medweave.sources.edge_lists import scan_edge_list, write_edge_list
from medweave.sources.files import read_files
from medweave.sources.ledger import ProcessedFileLedger
from medweave.sources.listing import MANIFEST_DIR, list_files
from medweave.sources.manifest import list_current_files
from medweave.sources.paths import require_path
from medweave.sources.pdf_tools import INSTALLED_TOOLS, PdfTools
from medweave.sources.registry import scan_registry
from medweave.sources.scratch import materialize, release
from medweave.sources.shards import deduplicate_files_by_name, inherit_sharding
from medweave.sources.side_by_side import run_concurrently
from medweave.sources.tables import save_table
from medweave.sources.waves import process_in_batches
from medweave.sources.web import DEFAULT_PARALLELISM, Fetcher, fetch_documents, http_get


def download_documents(
    spark: SparkSession,
    releases: str,
    store: str,
    *,
    since: date = DEFAULT_SINCE,
    dry_run: bool = True,
    site: str = PUBLIC_SITE,
    fetcher: Fetcher = http_get,
    parallelism: int = DEFAULT_PARALLELISM,
    calls_per_task: int | None = None,
) -> DataFrame:
    """Download the missing summaries of submissions decided after ``since`` to ``<store>/raw``.

    ``releases`` is a directory of zipped registry releases or a release URL. Returns the outcome of each URL, which
    is also appended to ``<store>/fetch_log`` after each batch. Progress is inferred from the store's contents, so a
    rerun fetches only missing documents. A dry run (the default) fetches no documents, writes nothing and returns
    counts of the pending work.
    """

    def commit_batch(responses: DataFrame) -> DataFrame:
        batch_log = write_documents(classify_responses(responses), store)
        batch_log.withColumn("logged_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(f"{store}/fetch_log")
        return batch_log

    registry, stored_documents = run_concurrently(
        spark,
        lambda: scan_registry(spark, releases, fetcher=fetcher),
        lambda: list_documents(spark, store, keep=not dry_run),
    )
    plan = plan_downloads(registry, get_collected_ids(stored_documents), since, site)
    if dry_run:
        return work_counts(stored_documents, plan)
    fetch_log = fetch_documents(
        plan, fetcher, parallelism, commit=commit_batch, calls_per_task=calls_per_task
    )
    return fetch_log.select("url", "outcome", "object_name", "stored_bytes")


def _count_pending_conversions(documents: DataFrame) -> DataFrame:
    return documents.agg(F.lit("to_convert").alias("metric"), F.count("*").alias("n"))


def _save_conversions(conversions: DataFrame, destination: str) -> DataFrame:
    """Save the conversions, quarantine unreadable files and return the conversions without the error columns."""
    saved_conversions = save_table(conversions, destination, "conversions")
    save_table(
        saved_conversions.select("object_name", "fault").dropna(),
        destination,
        "quarantine",
    )
    return saved_conversions.drop("error", "fault")


def convert_documents(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    dry_run: bool = True,
    tools: PdfTools = INSTALLED_TOOLS,
    probes: DataFrame | None = None,
) -> DataFrame:
    """Extract the text of each document directly under ``source`` and write it to ``destination``.

    Returns each document's conversion route, success flag and text. The ``<destination>/conversions`` table also
    records failure reasons, and ``quarantine`` lists unreadable files. Pass ``probes(object_name, probe_code,
    font_count)`` if the documents have already been probed. The output inherits the sharding of ``source``. A dry run
    (the default) only counts the documents.
    """
    require_path(spark, source)
    store, folder = posixpath.split(source.rstrip("/"))
    store = store or "."
    listing = list_documents(spark, store, folder)
    if dry_run:
        return _count_pending_conversions(listing)
    if probes is not None:
        listing = listing.join(
            probes.select("object_name", "probe_code", "font_count"),
            "object_name",
            "left",
        )
    inherit_sharding(spark, destination, source)
    conversions = _save_conversions(
        extract_text(read_documents(listing, store), tools), destination
    )
    write_texts(conversions, destination)
    return conversions


def _find_pending_documents(
    spark: SparkSession, source: str, destination: str, ledger: ProcessedFileLedger
) -> DataFrame:
    """Return documents that are unprocessed or have no text, plus any sharing their ``text_name``, with stamps."""
    name = F.col("name")
    documents = ledger.stamped(
        deduplicate_files_by_name(list_files(spark, source)).filter(~name.contains("/"))
    )
    documents = documents.withColumn("text_name", text_name(name))
    existing_texts = (
        list_current_files(spark, destination)
        .filter("fault IS NULL")
        .select(name.alias("text_name"))
    )
    processed = (
        documents.groupBy("text_name")
        .agg(F.bool_and("done").alias("done"))
        .filter("done")
    )
    return documents.join(
        processed.join(existing_texts, "text_name", "left_semi"),
        "text_name",
        "left_anti",
    )


def convert_changed_documents(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    dry_run: bool = True,
    tools: PdfTools = INSTALLED_TOOLS,
    calls_per_task: int | None = None,
) -> DataFrame:
    """Convert documents incrementally, producing the same text files as ``convert_documents``.

    Reads only documents that are new, modified, previously failed or missing their text file. They are converted in
    batches and recorded in a ledger in ``destination``, so an interrupted job repeats at most one batch. The result
    and the ``conversions`` and ``quarantine`` tables cover only this run's documents. A dry run (the default) only
    counts them.
    """

    def convert_batch(batch: DataFrame) -> DataFrame:
        converted = materialize(
            extract_text(read_files(batch.drop("text_name"), source), tools)
        )
        add_texts(converted, destination)
        ledger.note(converted.filter("ok"))
        return converted

    require_path(spark, source)
    ledger = ProcessedFileLedger(
        spark, f"{destination}/{MANIFEST_DIR}/converted", source
    )
    object_name = F.concat(
        F.lit(f"{posixpath.basename(source.rstrip('/'))}/"), "name"
    ).alias("object_name")
    pending = _find_pending_documents(spark, source, destination, ledger).select(
        object_name, "text_name", "file_path", "stamp"
    )
    if dry_run:
        return _count_pending_conversions(pending)
    inherit_sharding(spark, destination, source)
    converted = process_in_batches(
        pending,
        F.col("text_name"),
        convert_batch,
        estimate_num_partitions(pending),
        calls_per_task,
    )
    list_current_files(spark, destination, keep=True)
    return _save_conversions(converted.drop("file_path", "stamp"), destination)


def mine_citations(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Extract all citations from the files under ``texts`` to ``<output>/edges.txt`` and return the edge list.

    A missing or empty directory yields an empty list. Unreadable files are listed in ``<output>/quarantine``.
    """
    device_id = device_id_from_path(F.col("file_path"))
    cited_id = F.explode_outer(device_ids(F.col("body")))
    extracted = scan_texts(spark, texts).select(
        "file_path", "fault", device_id.alias("device"), cited_id.alias("predicate")
    )
    citations = materialize(extracted)
    edge_list_path, _ = run_concurrently(
        spark,
        lambda: write_edge_list(citations.filter("predicate IS NOT NULL"), output),
        lambda: save_table(
            citations.select("file_path", "fault").dropna(), output, "quarantine"
        ),
    )
    release(citations)
    return scan_edge_list(spark, edge_list_path)
