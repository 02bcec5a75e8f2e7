"""Plan summary downloads, classify HTTP responses and audit the collected documents."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.functions.documents import (
    DOCUMENT_FOLDER,
    PDF_CONTENT_TYPE,
    PDF_END,
    PDF_START,
    PUBLIC_SITE,
    derive_document_names,
    build_document_url,
    is_in_document_folder,
    url_to_object_name,
    extract_device_id,
)
from medweave.functions.text import drop_last_chars
from medweave.operators.mining import get_device_texts
from medweave.operators.registry import (
    DEFAULT_SINCE,
    filter_decided_since,
    get_registered_devices,
)
from medweave.operators.skew import skew_join, tagged_union, union_all


def get_collected_ids(objects: DataFrame) -> DataFrame:
    """Return the ``device`` id of each validly named document in an object store listing."""
    return objects.select(
        extract_device_id(F.col("object_name")).alias("device")
    ).dropna()


def find_pending_documents(registry: DataFrame, collected: DataFrame) -> DataFrame:
    """Return the registry rows whose ``knumber`` is not a collected ``device``, keeping duplicates and null ids."""
    return skew_join(
        registry,
        collected.select(F.col("device").alias("knumber")),
        "knumber",
        "left_anti",
    )


def plan_downloads(
    registry: DataFrame,
    collected: DataFrame,
    since: date = DEFAULT_SINCE,
    site: str = PUBLIC_SITE,
) -> DataFrame:
    """Return the uncollected registry rows decided after ``since``, with their download URL and document names."""
    pending = find_pending_documents(filter_decided_since(registry, since), collected)
    return (
        pending.withColumn(
            "url", build_document_url(F.col("knumber"), F.col("datereceived"), site)
        )
        .withColumn("names", derive_document_names(F.col("url")))
        .select("knumber", "decision_date", "url", "names.*")
    )


def work_counts(objects: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the dry-run report as ``(metric, n)``: ids collected, rows to fetch and documents to convert."""
    dfs_by_metric = {
        "collected": get_collected_ids(objects),
        "to_fetch": plan,
        "to_convert": objects.filter(is_in_document_folder(F.col("object_name"))),
    }
    return union_all(
        df.agg(F.lit(name).alias("metric"), F.count("*").alias("n"))
        for name, df in dfs_by_metric.items()
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, which is ``ok`` only for an HTTP 200 with exactly the PDF content type.

    The site returns an HTML page with status 200 for some unknown URLs, so the content type must be checked.
    """
    status = F.col("status_code")
    content_type = F.col("content_type")
    outcome = (
        F.when(F.col("fetch_error").isNotNull() | status.isNull(), "error")
        .when(status != 200, "bad_status")
        .when(content_type.isNull(), "error")
        .when(content_type != PDF_CONTENT_TYPE, "not_pdf")
        .otherwise("ok")
    )
    return responses.withColumn("outcome", outcome)


def flag_damaged_pdfs(classified: DataFrame) -> DataFrame:
    """Change the outcome from ``ok`` to ``damaged`` where the body lacks the PDF header or end-of-file marker."""
    body = F.coalesce("body", F.lit(b""))
    outcome = F.col("outcome")
    is_complete = F.startswith(body, F.lit(PDF_START)) & F.contains(
        body, F.lit(PDF_END)
    )
    return classified.withColumn(
        "outcome",
        F.when((outcome == "ok") & ~is_complete, "damaged").otherwise(outcome),
    )


def build_retry_list(responses: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the failure history of each URL with no successful fetch and no stored document."""
    fetch_order = F.struct("fetched_at", "response_id")
    history = (
        classify_responses(responses)
        .groupBy("url")
        .agg(
            F.count("*").alias("tries"),
            F.min("fetched_at").alias("first_tried"),
            F.max("fetched_at").alias("last_tried"),
            F.max_by("outcome", fetch_order).alias("last_outcome"),
            F.max_by("status_code", fetch_order).alias("last_status"),
            F.bool_or(F.col("outcome") == "ok").alias("succeeded"),
        )
    )
    failed = history.filter(~F.col("succeeded")).drop("succeeded")
    return failed.join(
        objects, url_to_object_name(F.col("url")) == F.col("object_name"), "left_anti"
    )


def audit_storage(objects: DataFrame, registry: DataFrame) -> DataFrame:
    """Report each stored object's first failed check, or ``ok``. Bodies are validated before the join."""
    device = extract_device_id(F.col("object_name"))
    body = F.col("body")
    failure_reason = (
        F.when(device.isNull(), "misplaced")
        .when(body.isNull(), "unreadable")
        .when(F.length(body) == 0, "empty")
        .when(~F.startswith(body, F.lit(PDF_START)), "not_pdf")
        .when(~F.contains(body, F.lit(PDF_END)), "truncated")
    )
    validated = objects.select(
        "object_name",
        device.alias("device"),
        F.length(body).cast("long").alias("size"),
        failure_reason.alias("damage"),
    )
    registered = get_registered_devices(registry).select(
        "device", F.lit("ok").alias("known")
    )
    return skew_join(validated, registered, "device", "left").select(
        "object_name",
        "device",
        F.col("size").alias("size_bytes"),
        F.coalesce("damage", "known", F.lit("unregistered")).alias("finding"),
    )


def compute_coverage(
    registry: DataFrame, objects: DataFrame, texts: DataFrame, citations: DataFrame
) -> DataFrame:
    """Count the devices with a document, with a text and with known predicates, per decision year and panel."""
    documents = objects.filter(F.col("object_name").like(f"{DOCUMENT_FOLDER}/%.pdf"))
    device_id = drop_last_chars(
        F.substr("object_name", F.lit(len(DOCUMENT_FOLDER) + 2)), len(".pdf")
    )
    dfs_by_metric = {
        "with_document": documents.withColumn("device", device_id),
        "with_text": get_device_texts(texts.filter(F.col("body") != "")),
        "with_predicates": citations.filter("device != predicate"),
    }
    coverage_flags = (
        tagged_union(dfs_by_metric, "kind", "device")
        .groupBy("device")
        .agg(*(F.bool_or(F.col("kind") == name).alias(name) for name in dfs_by_metric))
    )
    return (
        get_registered_devices(registry)
        .join(coverage_flags, "device", "left")
        .groupBy(F.year("decided").alias("decision_year"), "panel")
        .agg(
            F.count("*").alias("devices"),
            *(F.count_if(name).alias(name) for name in dfs_by_metric),
        )
    )
