"""Jobs that export and import DICOM files to exchange instances with other imaging software."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dates import timestamp_ntz_literal
from medweave.functions.dicom import is_filename_safe_uid
from medweave.operators.archive import UID, deduplicate_by_uid, filter_with_uid
from medweave.operators.instances import Producer
from medweave.sources.dicom_files import (
    encode_dicom_file,
    lost_keys,
    scan_dicom_files,
    transfer_syntax,
)
from medweave.sources.dicom_format import Element
from medweave.sources.files import write_files_lazily
from medweave.sources.paths import require_path
from medweave.sources.scratch import materialize, release
from medweave.sources.tables import as_table, save_table


def export_instances(
    instances: DataFrame,
    output: str,
    producer: Producer = Producer(),
    keywords: Mapping[str, Element] | None = None,
) -> DataFrame:
    """Write the latest record for each UID to ``<output>/files/<UID>.dcm``, overwriting any existing file.

    Accepts received or generated instances; missing columns are treated as null. Instances whose UID is not a safe
    file name, or that have no SOP class, are listed in ``<output>/quarantine``. Returns each UID with its
    ``arrival_id`` and, if it was written, its ``file_name`` and ``transfer_syntax_uid``.

    Additional text attributes named in ``keywords`` are written from the ``extra`` map. Any other keys in that map
    are listed in ``<output>/lost_keys``.
    """
    instances = as_table(instances, "received_instances")
    error_reason = F.when(~is_filename_safe_uid(F.col(UID)), "unusable_uid")
    error_reason = error_reason.when(
        F.coalesce("sop_class_uid", F.lit("")) == "", "no_class"
    )
    files = (
        deduplicate_by_uid(instances)
        .unionByName(instances.filter(F.isnull(UID)))
        .select(
            UID,
            "arrival_id",
            F.when(error_reason.isNull(), F.concat(UID, F.lit(".dcm"))).alias(
                "file_name"
            ),
            F.when(error_reason.isNull(), transfer_syntax()).alias(
                "transfer_syntax_uid"
            ),
            error_reason.alias("fault"),
            F.when(error_reason.isNull(), lost_keys(F.col("extra"), keywords)).alias(
                "lost_keys"
            ),
            encode_dicom_file(producer, keywords).alias("body"),
        )
    )
    export_log = materialize(write_files_lazily(files, f"{output}/files", "file_name"))
    save_table(
        export_log.filter("fault IS NOT NULL").select(UID, "arrival_id", "fault"),
        output,
        "quarantine",
    )
    save_table(
        export_log.filter("lost_keys != ''").select("file_name", "lost_keys"),
        output,
        "lost_keys",
    )
    return filter_with_uid(export_log).drop("fault", "lost_keys")


def load_instances(
    spark: SparkSession, folder: str, output: str, received_at: datetime | None = None
) -> DataFrame:
    """Load a directory tree of DICOM files, with their paths, into ``<output>/instances`` for the archive to merge.

    All rows share one ``received_at`` timestamp, which defaults to the current UTC time. Each ``arrival_id`` is a
    hash of the file path and that timestamp. Corrupt files are listed in ``<output>/quarantine``. Returns one row
    per file, with its ``fault`` if any.
    """
    require_path(spark, folder)
    received_ts = timestamp_ntz_literal(
        received_at or datetime.now(UTC).replace(tzinfo=None)
    )
    files = materialize(scan_dicom_files(spark, folder))
    arrival_columns = {
        "received_at": received_ts,
        "arrival_id": F.xxhash64("file_path", received_ts),
    }
    arrivals = files.filter("fault IS NULL").withColumns(arrival_columns)
    quarantined = save_table(
        files.filter("fault IS NOT NULL").select("file_path", "fault"),
        output,
        "quarantine",
    )
    loaded = save_table(
        as_table(arrivals, "received_instances", "file_path"), output, "instances"
    )
    release(files)
    return loaded.unionByName(quarantined, allowMissingColumns=True)
