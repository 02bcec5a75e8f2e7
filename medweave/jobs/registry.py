"""Load published registry releases and maintain the current row for each submission."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dates import decision_date
from medweave.functions.text import row_fingerprint, sha256
from medweave.operators.collection import find_pending_documents
from medweave.operators.registry import DEFAULT_SINCE, filter_decided_since
from medweave.operators.skew import deduplicate_by_max, tagged_union
from medweave.sources.keyed_table import KeyedTable
from medweave.sources.registry import (
    fetch_archives,
    filter_valid_records,
    parse_releases,
    scan_archives,
)
from medweave.sources.scratch import materialize
from medweave.sources.tables import REGISTRY_COLUMNS, SCHEMAS, save_table
from medweave.sources.web import Fetcher, http_get

_RELEASE_TYPE = "struct<published_at timestamp_ntz, file_name string, line_no bigint>"


def load_registry(spark: SparkSession, releases: str, output: str) -> DataFrame:
    """Load ZIP files from a directory or URL into the ``<output>/registry`` table and return it.

    Over-long lines and unreadable archives are written to ``<output>/quarantine``.
    """
    parsed = materialize(parse_releases(scan_archives(spark, releases)))
    parse_errors = parsed.filter("fault IS NOT NULL").select(
        "file_name", "line_no", "fault", "line"
    )
    save_table(parse_errors, output, "quarantine")
    return save_table(
        filter_valid_records(parsed).withColumn("decision_date", decision_date()),
        output,
        "registry",
    )


def fetch_releases(
    urls: DataFrame,
    collected_ids: DataFrame,
    output: str,
    since: date = DEFAULT_SINCE,
    fetcher: Fetcher = http_get,
) -> DataFrame:
    """Fetch the releases listed in ``urls(url)`` into ``<output>/registry`` and return a report with one row each.

    The report, also saved as ``releases``, contains the ``outcome`` (``failed``, ``unreadable`` or ``loaded``) and a
    digest of the response body. Loaded releases also have counts of ``records``, ``bad_lines`` and ``to_fetch``
    (records decided after ``since`` and not in ``collected_ids``). All errors are written to ``<output>/quarantine``.
    """
    fetched = fetch_archives(urls, fetcher)
    parsed = materialize(
        parse_releases(fetched.filter("failure IS NULL").select("url", "body"))
    )
    parse_errors = parsed.filter("fault IS NOT NULL").select(
        "url", "line_no", "fault", "line"
    )
    fetch_errors = fetched.select("url", F.col("failure").alias("fault")).dropna()
    save_table(
        parse_errors.unionByName(fetch_errors, allowMissingColumns=True),
        output,
        "quarantine",
    )
    records = save_table(filter_valid_records(parsed), output, "registry")

    rows_by_metric = {
        "records": records,
        "bad_lines": parse_errors.filter("line IS NOT NULL"),
        "to_fetch": find_pending_documents(
            filter_decided_since(records, since), collected_ids
        ),
    }
    rows_by_kind = rows_by_metric | {"unreadable": parse_errors.filter("line IS NULL")}
    counts = (
        tagged_union(rows_by_kind, "kind", "url")
        .groupBy("url")
        .pivot("kind", list(rows_by_kind))
        .count()
    )
    outcome = (
        F.when(F.isnotnull("failure"), "failed")
        .when(F.isnotnull("unreadable"), "unreadable")
        .otherwise("loaded")
    )
    digests = fetched.select(
        "url", "failure", sha256(F.col("body")).alias("body_sha256")
    )
    report = digests.join(counts, "url", "left").select(
        "url",
        outcome.alias("outcome"),
        "body_sha256",
        *(
            F.when(outcome == "loaded", F.zeroifnull(metric)).alias(metric)
            for metric in rows_by_metric
        ),
    )
    return save_table(report, output, "releases")


def _content_fingerprint() -> Column:
    return row_fingerprint(*REGISTRY_COLUMNS)


class CurrentRegistry:
    """The current row for each submission, stored in ``<folder>/registry`` and upserted from releases.

    Each row records its source line in ``release``, so releases can be applied late, repeatedly or out of order.
    ``base`` holds a fingerprint of the row's initial contents. Records that cannot be applied are written to
    ``<folder>/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark,
            f"{folder}/registry",
            ["knumber"],
            f"{SCHEMAS['submissions']}, release {_RELEASE_TYPE}, base string",
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            ["file_name", "line_no"],
            f"file_name string, line_no bigint, fault string, line string, {SCHEMAS['submissions']}",
        )

    def start_from(self, submissions: DataFrame) -> None:
        """If the table does not exist, initialise it with each submission's latest row by decision date."""
        if self.table.is_new():
            valid_submissions = submissions.filter("knumber IS NOT NULL")
            latest = deduplicate_by_max(
                valid_submissions, "knumber", decision_date(), *REGISTRY_COLUMNS
            )
            self.table.upsert(
                latest.withColumns(
                    {
                        "release": F.lit(None).cast(_RELEASE_TYPE),
                        "base": _content_fingerprint(),
                    }
                )
            )

    def apply(self, releases: DataFrame) -> None:
        """Upsert records from ``releases(file_name, published_at, body)``. A newer record replaces the entire row."""
        fault = F.coalesce("fault", F.when(F.isnull("knumber"), "missing_key"))
        parsed = materialize(parse_releases(releases).withColumn("fault", fault))
        self.quarantine.upsert(parsed.filter("fault IS NOT NULL"))
        records = filter_valid_records(parsed).select(
            *REGISTRY_COLUMNS,
            F.struct("published_at", "file_name", "line_no").alias("release"),
        )
        existing = self.table.current(F.col("release").alias("stored_release"), "base")
        latest = deduplicate_by_max(records, "knumber", "release").join(
            existing, "knumber", "left"
        )
        self.table.upsert(
            latest.filter("stored_release IS NULL OR release > stored_release")
        )

    def rows(self) -> DataFrame:
        """Return the current rows with their ``change`` type relative to the initial registry."""
        change = (
            F.when(F.isnull("base"), "inserted")
            .when(F.col("base") == _content_fingerprint(), "unchanged")
            .otherwise("updated")
        )
        return self.table.current().select(*REGISTRY_COLUMNS, change.alias("change"))
