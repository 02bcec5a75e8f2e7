"""Queries over the registry, the fetch log and the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dates import decision_date
from medweave.functions.documents import (
    DOCUMENT_FOLDER,
    derive_document_names,
    build_document_url,
    is_in_document_folder,
    url_to_object_name,
)
from medweave.functions.text import byte_count, sha256
from medweave.jobs.registry import CurrentRegistry
from medweave.operators import collection, conversion, registry
from medweave.operators.skew import deduplicate_by_max
from medweave.sources import documents
from medweave.sources.pdf_tools import PLAIN_TOOLS
from medweave.sources.scratch import materialize, new_scratch_folder
from medweave.sources.shards import enable_sharding
from medweave.sources.tables import read_table, save_table

DOCUMENT_SITE = "https://devices.example/docs"


def decision_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed decision date of each registry row. Invalid dates parse to null."""
    submissions = read_table(spark, data_dir, "submissions")
    return submissions.select(
        "knumber", "decisiondate", decision_date().alias("decision_date")
    )


def recent_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows with a decision date after the collection cutoff."""
    return registry.filter_decided_since(read_table(spark, data_dir, "submissions"))


def document_urls(
    spark: SparkSession, data_dir: str, site: str = DOCUMENT_SITE
) -> DataFrame:
    """Build the summary document URL for each registry row."""
    url = build_document_url(F.col("knumber"), F.col("datereceived"), site)
    return read_table(spark, data_dir, "submissions").select(
        "knumber", "datereceived", url.alias("url")
    )


def uncollected_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows that have no stored document, regardless of date."""
    collected_ids = collection.get_collected_ids(
        read_table(spark, data_dir, "stored_objects")
    )
    return collection.find_pending_documents(
        read_table(spark, data_dir, "submissions"), collected_ids
    )


def plan_downloads(
    spark: SparkSession, data_dir: str, site: str = DOCUMENT_SITE
) -> DataFrame:
    """Return the recently decided submissions pending download, with their URLs and file names."""
    collected_ids = collection.get_collected_ids(
        read_table(spark, data_dir, "stored_objects")
    )
    return collection.plan_downloads(
        read_table(spark, data_dir, "submissions"), collected_ids, site=site
    )


def work_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected IDs, the registry rows left to fetch and the files to convert."""
    return collection.work_counts(
        read_table(spark, data_dir, "stored_objects"), plan_downloads(spark, data_dir)
    )


def fetched_document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the document and text file names from the URL of each logged fetch."""
    responses = read_table(spark, data_dir, "http_responses").withColumn(
        "names", derive_document_names(F.col("url"))
    )
    return responses.select("response_id", "url", "names.*")


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response as an accepted document or by its rejection reason."""
    responses = read_table(spark, data_dir, "http_responses")
    return collection.classify_responses(responses).select(
        "response_id", "url", "outcome"
    )


def restore_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest accepted response per object name to a sharded store and list the store's contents."""
    store_dir = output or new_scratch_folder(spark)
    enable_sharding(spark, f"{store_dir}/{DOCUMENT_FOLDER}")
    responses = collection.classify_responses(
        read_table(spark, data_dir, "http_responses")
    )
    accepted = responses.filter("outcome = 'ok'").withColumn(
        "object_name", url_to_object_name(F.col("url"))
    )
    documents.write_documents(
        deduplicate_by_max(accepted, "object_name", "response_id"), store_dir
    )
    body = F.col("body")
    return documents.scan_documents(spark, store_dir).select(
        "object_name",
        byte_count(body).alias("stored_bytes"),
        sha256(body).alias("body_sha256"),
    )


def extraction_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction route for each stored object: text layer or OCR."""
    routed = conversion.route_extraction(read_table(spark, data_dir, "stored_objects"))
    return routed.select("object_name", "probe_code", "font_count", "route")


def extracted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-probe every stored object and extract its text with the plain PDF tools."""
    objects = read_table(spark, data_dir, "stored_objects").select(
        "object_name", "body"
    )
    return conversion.extract_text(objects, PLAIN_TOOLS).drop("error")


def export_texts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one text file per readable stored document to a sharded directory and read the files back."""
    output_dir = output or new_scratch_folder(spark)
    enable_sharding(spark, output_dir)
    conversions = extracted_texts(spark, data_dir).filter(
        is_in_document_folder(F.col("object_name"))
    )
    documents.write_texts(materialize(conversions), output_dir)
    return documents.scan_texts(spark, output_dir).drop("fault")


def upsert_registry_releases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all published releases into the loaded registry and return the current row per submission."""
    current_registry = CurrentRegistry(spark, output or new_scratch_folder(spark))
    current_registry.start_from(read_table(spark, data_dir, "submissions"))
    current_registry.apply(read_table(spark, data_dir, "registry_files"))
    return current_registry.rows()


def registry_quality_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count registry data quality violations that would affect a collection run. Writes ``failing_rows``."""
    check_results = materialize(
        registry.check_registry(read_table(spark, data_dir, "submissions"))
    )
    save_table(
        check_results.filter(F.size("faults") > 0),
        output or new_scratch_folder(spark),
        "failing_rows",
    )
    return registry.count_registry_faults(check_results)


def review_time_by_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from receipt to decision per review panel and decision year."""
    return registry.summarize_review_times(read_table(spark, data_dir, "submissions"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submissions with a document, with text and with known predicates per decision year and panel."""
    table_names = ("submissions", "stored_objects", "summary_texts", "citations")
    return collection.compute_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def fetch_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that failed on every fetch attempt and are still missing from the store."""
    return collection.build_retry_list(
        read_table(spark, data_dir, "http_responses"),
        read_table(spark, data_dir, "stored_objects"),
    )


def storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored object as misplaced, empty, corrupt, unregistered or valid."""
    return collection.audit_storage(
        read_table(spark, data_dir, "stored_objects"),
        read_table(spark, data_dir, "submissions"),
    )


def conversion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with missing, blank or stale text, and orphaned texts with no source document."""
    return conversion.find_backlog(
        read_table(spark, data_dir, "stored_objects"),
        read_table(spark, data_dir, "summary_texts"),
    )
