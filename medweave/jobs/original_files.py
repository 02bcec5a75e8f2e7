"""Archive received DICOM files unmodified, including compressed pixel data and private elements.

Only the file metadata is parsed, to extract the UID. Each file is stored in full and can be restored byte for byte.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dates import timestamp_ntz_literal
from medweave.functions.dicom import is_filename_safe_uid
from medweave.functions.generic import integer_divide
from medweave.functions.text import byte_count, sha256
from medweave.jobs.archive import Archive
from medweave.operators.archive import ARRIVAL_ORDER, UID
from medweave.sources.dicom_files import parse_file_header
from medweave.sources.files import read_files, write_files_lazily
from medweave.sources.ledger import ProcessedFileLedger
from medweave.sources.listing import list_files
from medweave.sources.paths import require_path
from medweave.sources.scratch import materialize, materialize_counted, release

_SCHEMA = f"""
    {UID} string, received_at timestamp_ntz, arrival_id bigint, file_path string, fault string, sop_class_uid string,
    transfer_syntax_uid string, dataset_bytes bigint, dataset_sha256 string, content binary"""


def _with_arrival_order(listing: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """Add arrival order columns from each file's latest receipt, falling back to its modification time."""
    modified_at = F.timestamp_add(
        "MICROSECOND",
        integer_divide(F.col("modified"), 1_000),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
    fallback_order = F.struct(
        modified_at.alias("received_at"),
        F.xxhash64("file_path", "modified").alias("arrival_id"),
    )
    if receipts is None:
        return listing.select("*", F.inline(F.array(fallback_order)))
    latest_receipts = receipts.groupBy("file_path").agg(
        F.max(F.struct(*ARRIVAL_ORDER)).alias("logged")
    )
    arrival_order = F.inline(F.array(F.coalesce("logged", fallback_order)))
    return listing.join(latest_receipts, "file_path", "left").select(
        *listing.columns, arrival_order
    )


class OriginalFileArchive:
    """Store the latest file per UID in ``<folder>/archive``.

    Files without a usable UID are written to ``quarantine`` with a reason.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.archive = Archive(spark, folder, schema=_SCHEMA)

    def take_in(self, source: str, receipts: DataFrame | None = None) -> int:
        """Ingest all files under ``source``. Directories may overlap and be ingested in any order or repeatedly.

        A later file replaces an earlier one with the same UID. Order is determined by the receiver's log,
        ``receipts(file_path, received_at, arrival_id)``; files without a receipt use their modification time.

        Previously ingested files are skipped unless the file or its receipt has changed, so a receiver's growing
        directory can be ingested incrementally. Returns the number of files opened.
        """
        require_path(self._spark, source)
        ledger = ProcessedFileLedger(self._spark, f"{self._folder}/taken_in", source)
        listing = list_files(self._spark, source)
        stamped_files = ledger.stamped(
            _with_arrival_order(listing, receipts), *ARRIVAL_ORDER
        )
        pending, pending_count = materialize_counted(stamped_files.filter("NOT done"))
        if pending_count:
            self._merge(read_files(pending, source), ledger)
        release(listing, pending)
        return pending_count

    def restore(self, destination: str, uids: DataFrame | None = None) -> DataFrame:
        """Write each archived file, optionally filtered by ``uids``, as ``<UID>.dcm`` and return the file metadata."""
        files = (
            self.archive.instances(uids)
            .withColumnRenamed("content", "body")
            .drop("fault")
        )
        named_files = files.withColumn("file_name", F.concat(UID, F.lit(".dcm")))
        return materialize(write_files_lazily(named_files, destination, "file_name"))

    def _merge(self, files: DataFrame, ledger: ProcessedFileLedger) -> None:
        uid = F.col("head.media_storage_sop_instance_uid")
        dataset = F.substr("body", F.col("head.length") + 1)
        fault = F.coalesce(
            "fault", "head.fault", F.when(~is_filename_safe_uid(uid), "unusable_uid")
        )
        arrivals = materialize(
            files.withColumn("head", parse_file_header(F.col("body"))).select(
                F.when(fault.isNull(), uid).alias(UID),
                *ARRIVAL_ORDER,
                "file_path",
                fault.alias("fault"),
                F.col("head.media_storage_sop_class_uid").alias("sop_class_uid"),
                "head.transfer_syntax_uid",
                byte_count(dataset).alias("dataset_bytes"),
                sha256(dataset).alias("dataset_sha256"),
                F.col("body").alias("content"),
                F.when(F.isnull("fault"), F.col("stamp")).alias("stamp"),
            )
        )
        self.archive.merge(arrivals.drop("stamp"))
        ledger.note(arrivals.filter("stamp IS NOT NULL"))
        release(arrivals)
