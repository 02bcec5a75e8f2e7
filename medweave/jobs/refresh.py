"""Run planning, fetching, conversion, citation mining and the graph merge as a single resumable job."""

import posixpath
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.documents import (
    DOCUMENT_FOLDER,
    PUBLIC_SITE,
    url_to_object_name,
)
from medweave.functions.text import sha256
from medweave.jobs.lineage import AppendOnlyGraph
from medweave.operators.collection import (
    classify_responses,
    get_collected_ids,
    plan_downloads,
    flag_damaged_pdfs,
    work_counts,
)
from medweave.operators.conversion import extract_text
from medweave.operators.graph.model import EDGE_KEYS, build_citation_edges
from medweave.operators.mining import explode_cited_ids
from medweave.operators.registry import DEFAULT_SINCE
from medweave.operators.skew import split_by_key_uniqueness, tagged_union
from medweave.sources.documents import (
    list_documents,
    read_documents,
    write_documents,
    write_texts,
)
from medweave.sources.edge_lists import is_serializable_edge, write_edge_list
from medweave.sources.pdf_tools import INSTALLED_TOOLS, PdfTools
from medweave.sources.registry import scan_registry
from medweave.sources.scratch import materialize
from medweave.sources.shards import inherit_sharding
from medweave.sources.side_by_side import run_concurrently
from medweave.sources.tables import load_table, save_table
from medweave.sources.versions import (
    list_versions,
    current_version_path,
    next_version_path,
)
from medweave.sources.web import DEFAULT_PARALLELISM, Fetcher, fetch_documents, http_get

_RUNS = "runs"
_LAST_STAGE = "merged"


class _RefreshRun:
    """A versioned run directory with one checkpoint table per stage. Resumes the latest run if it is unfinished."""

    def __init__(self, spark: SparkSession, runs: str):
        latest_run = next(iter(list_versions(spark, runs)), None)
        is_unfinished = latest_run and not current_version_path(
            spark, f"{latest_run}/{_LAST_STAGE}"
        )
        self._spark = spark
        self.folder = latest_run if is_unfinished else next_version_path(spark, runs)

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load the stage's checkpoint if it exists; otherwise call ``compute`` and save and return the result."""
        if current_version_path(self._spark, f"{self.folder}/{name}"):
            return load_table(self._spark, self.folder, name)
        return save_table(compute(), self.folder, name)


def _resolve_download_targets(
    plan: DataFrame, stored_documents: DataFrame, run: _RefreshRun
) -> DataFrame:
    """Return ``(url, object_name, copy)`` for each planned URL.

    The store holds one body per object name, but every accepted response must be mined. URLs with a colliding object
    name therefore get a ``copy`` path in the run directory.
    """
    urls = (
        plan.select("url")
        .dropna()
        .distinct()
        .withColumn("object_name", url_to_object_name(F.col("url")))
    )
    unique, colliding = split_by_key_uniqueness(urls, "object_name", stored_documents)
    copy_path = F.concat(
        F.lit(f"{_RUNS}/{posixpath.basename(run.folder)}/bodies/"), sha256(F.col("url"))
    )
    return unique.unionByName(
        colliding.withColumn("copy", copy_path), allowMissingColumns=True
    )


def refresh_lineage(
    registry: DataFrame | str,
    store: str,
    *,
    saved_edges: DataFrame | None = None,
    since: date = DEFAULT_SINCE,
    dry_run: bool = True,
    site: str = PUBLIC_SITE,
    fetcher: Fetcher = http_get,
    parallelism: int = DEFAULT_PARALLELISM,
    tools: PdfTools = INSTALLED_TOOLS,
) -> DataFrame:
    """Download missing summaries and add their citations to the graph in ``<store>/graph``.

    ``registry`` is a DataFrame of submissions, a directory of zipped releases or a release URL. If the store has no
    graph, it is initialised from ``saved_edges`` when provided. Intact documents are written to ``<store>/raw`` and
    their text to ``<store>/text``, with the same sharding. Damaged documents are not stored, so the next run retries
    them. ``<store>/runs/v<n>`` holds the run's plan, responses and conversions (including failures) and edge list.
    Returns all edges of the graph, with ``is_new`` marking those added by this run. A dry run (the default) only
    counts the pending work.

    Documents are written as they arrive and only their names are passed between stages, so a resumed run does not
    download them again.
    """
    if isinstance(registry, str):
        registry = scan_registry(SparkSession.active(), registry, fetcher=fetcher)
    spark = registry.sparkSession
    stored_documents = list_documents(spark, store, keep=not dry_run)
    pending = plan_downloads(registry, get_collected_ids(stored_documents), since, site)
    if dry_run:
        return work_counts(stored_documents, pending)

    run = _RefreshRun(spark, f"{store}/{_RUNS}")
    graph = AppendOnlyGraph(spark, f"{store}/graph")
    plan, _ = run_concurrently(
        spark,
        lambda: run.stage("plan", lambda: pending.filter(F.col("knumber") != "")),
        lambda: None if saved_edges is None else graph.start_from(saved_edges),
    )
    targets = run.stage(
        "targets", lambda: _resolve_download_targets(plan, stored_documents, run)
    )

    def commit_batch(responses: DataFrame) -> DataFrame:
        return write_documents(
            flag_damaged_pdfs(classify_responses(responses)), store, "copy"
        )

    def fetch_missing() -> DataFrame:
        downloaded = targets.filter("copy IS NULL").join(
            stored_documents, "object_name", "left_semi"
        )
        fetch_log = fetch_documents(
            targets.join(downloaded, "url", "left_anti"),
            fetcher,
            parallelism,
            ["copy"],
            commit_batch,
        )
        return fetch_log.unionByName(
            downloaded.withColumn("outcome", F.lit("ok")), allowMissingColumns=True
        )

    def convert_accepted() -> DataFrame:
        files = accepted.select("url", "object_name", F.col("copy").alias("file_path"))
        return extract_text(read_documents(files, store), tools)

    accepted = run.stage("responses", fetch_missing).filter("outcome = 'ok'")
    conversions = run.stage("conversions", convert_accepted)

    def mine_new_edges() -> DataFrame:
        inherit_sharding(spark, f"{store}/text", f"{store}/{DOCUMENT_FOLDER}")
        cited_ids = conversions.select("url", explode_cited_ids(F.col("text")))
        devices = plan.select("url", F.col("knumber").alias("device")).distinct()
        citations, _ = run_concurrently(
            spark,
            lambda: materialize(cited_ids.join(devices, "url")),
            lambda: write_texts(conversions, f"{store}/text"),
        )
        # Registry IDs the edge list format cannot represent (e.g. containing a comma) are still added to the graph.
        write_edge_list(citations.filter(is_serializable_edge()), run.folder)
        return build_citation_edges(citations).join(
            graph.edges.all_rows(), EDGE_KEYS, "left_anti"
        )

    def merge_new_edges() -> DataFrame:
        graph.add(new_edges, all_new=True)
        return new_edges.agg(F.count("*").alias("new_edges"))

    new_edges = run.stage("new_edges", mine_new_edges)
    run.stage(_LAST_STAGE, merge_new_edges)
    edges = tagged_union(
        {False: graph.edges.all_rows(), True: new_edges}, "is_new", *EDGE_KEYS
    )
    return edges.groupBy(*EDGE_KEYS).agg(F.max("is_new").alias("is_new"))
