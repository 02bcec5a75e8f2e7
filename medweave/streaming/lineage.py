"""Streaming jobs for fetch results and summary texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medweave.functions.documents import url_to_object_name
from medweave.functions.text import base_name, byte_count, sha256
from medweave.jobs.lineage import AppendOnlyGraph
from medweave.operators.collection import classify_responses
from medweave.operators.graph.model import EDGE_KEYS, build_citation_edges
from medweave.operators.mining import extract_citations
from medweave.sources.documents import (
    filter_already_stored,
    read_documents,
    write_documents,
)
from medweave.sources.keyed_table import KeyedTable
from medweave.sources.scratch import materialize
from medweave.streaming.job import StreamJob


class DocumentIngestJob(StreamJob):
    """Writes the first accepted response for each object name to the document store at ``folder``.

    Objects stored by other writers or listed in ``existing(object_name)`` are skipped. The ``documents`` table maps
    each stored file to its source response, and responses that are not accepted go to ``rejected``. The first
    response is the one with the lowest ``response_id`` (log order), which may not be the first to be streamed.
    """

    def __init__(self, folder: str, existing: DataFrame):
        super().__init__(folder)
        self._existing_names = existing.select("object_name")
        self.documents = KeyedTable(
            existing.sparkSession,
            f"{folder}/documents",
            ["object_name"],
            "object_name string, response_id bigint",
        )
        self.rejected = KeyedTable(
            existing.sparkSession,
            f"{folder}/rejected",
            ["response_id"],
            "response_id bigint, url string, fetched_at timestamp_ntz, outcome string, status_code int, "
            "content_type string, fetch_error string",
        )

    def changes(self, responses: DataFrame) -> DataFrame:
        outcome = F.col("outcome")
        is_unnamed = (outcome == "ok") & base_name(F.col("url")).isin("", ".", "..")
        return classify_responses(responses).withColumn(
            "outcome", F.when(is_unnamed, "unnamed").otherwise(outcome)
        )

    def store(self, changes: DataFrame) -> None:
        self.rejected.upsert(changes.filter("outcome != 'ok'"))
        accepted = changes.filter("outcome = 'ok'")
        by_name = accepted.groupBy(
            url_to_object_name(F.col("url")).alias("object_name")
        )
        earliest = by_name.agg(F.min("response_id").alias("response_id"))
        tracked = self.documents.current(
            among=earliest.select("object_name")
        ).withColumnRenamed("response_id", "held_id")
        existing_names = self._existing_names.union(
            filter_already_stored(earliest.select("object_name"), self.folder)
        )
        is_external = (F.col("object_name") == F.col("taken")) & F.isnull("held_id")
        candidates = earliest.join(tracked, "object_name", "left").filter(
            "held_id IS NULL OR response_id <= held_id"
        )
        to_write = materialize(
            candidates.join(existing_names.toDF("taken"), is_external, "left_anti")
        )
        # Record the name before writing its file, so a restarted job does not mistake the file for another writer's.
        self.documents.upsert(to_write)
        write_documents(
            accepted.join(to_write, "response_id", "left_semi"), self.folder
        )

    def result(self) -> DataFrame:
        body = F.col("body")
        return read_documents(
            materialize(self.documents.current()), self.folder
        ).select(
            "object_name",
            "response_id",
            byte_count(body).alias("stored_bytes"),
            sha256(body).alias("body_sha256"),
        )


class LineageUpdateJob(StreamJob):
    """Adds the citations in each incoming text to a graph initialized from the saved ``citations``.

    The result contains the added edges, each with the timestamp of the earliest text it appears in.
    """

    def __init__(self, folder: str, citations: DataFrame):
        super().__init__(folder)
        self.graph = AppendOnlyGraph(citations.sparkSession, folder)
        self._citations = citations

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self.graph.start_from(build_citation_edges(self._citations))
        return super().start(*streams, every=every)

    def changes(self, texts: DataFrame) -> DataFrame:
        return (
            extract_citations(texts)
            .select("predicate", "device", "written_at")
            .toDF(*EDGE_KEYS, "seen")
        )

    def store(self, changes: DataFrame) -> None:
        self.graph.add(
            changes.groupBy(*EDGE_KEYS).agg(F.min("seen").alias("first_seen"))
        )

    def result(self) -> DataFrame:
        added_edges = self.graph.edges.all_rows().filter("first_seen IS NOT NULL")
        return added_edges.groupBy(*EDGE_KEYS).agg(
            F.min("first_seen").alias("first_seen")
        )
