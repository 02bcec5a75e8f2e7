"""Schemas and readers for a data folder's Parquet tables, and helpers for versioned job output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from medweave.functions.dicom import ATTRIBUTE_COLUMNS
from medweave.sources.versions import (
    writer_with_success_marker,
    next_version_path,
    resolve_read_path,
)

REGISTRY_COLUMNS = (
    "knumber",
    "applicant",
    "country_code",
    "datereceived",
    "decisiondate",
    "decision",
    "panel",
    "productcode",
    "devicename",
)

SCHEMAS = {
    "submissions": ", ".join(f"{name} string" for name in REGISTRY_COLUMNS),
    "registry_files": "file_name string, published_at timestamp_ntz, body binary",
    "stored_objects": """
        object_name string, updated_at timestamp_ntz, body binary, probe_code int, font_count int""",
    "http_responses": """
        response_id bigint, url string, fetched_at timestamp_ntz, status_code int, content_type string,
        body binary, fetch_error string""",
    "summary_texts": "file_path string, written_at timestamp_ntz, body string",
    "citations": "device string, predicate string, mined_at timestamp_ntz",
    "graph_files": "file_path string, body string",
    "transfer_attempts": """
        attempt_id bigint, run_id bigint, sender string, pdu_label string, image_bytes bigint,
        established boolean, store_status int, start_time double, end_time double, sent_at timestamp_ntz,
        sop_instance_uid string""",
    "log_lines": "file_path string, line_no bigint, line string",
    "source_images": "file_path string, pixel_mode string, height int, width int, pixels binary",
    "exam_requests": """
        exam_id bigint, num_images int, image_dir string, image_paths array<string>,
        image_attrs map<string,string>""",
    "received_instances": f"""
        arrival_id bigint, received_at timestamp_ntz,
        {", ".join(f"{name} string" for name in ATTRIBUTE_COLUMNS.values())},
        photometric_interpretation string, pixel_rows int, pixel_columns int, samples_per_pixel int,
        bits_allocated int, bits_stored int, high_bit int, pixel_representation int,
        planar_configuration int, pixel_data binary,
        file_meta struct<
            media_storage_sop_class_uid string, media_storage_sop_instance_uid string,
            transfer_syntax_uid string, implementation_version_name string,
            implementation_class_uid string, source_application_entity_title string>,
        is_implicit_vr boolean, is_little_endian boolean, extra map<string,string>""",
}

DEFAULT_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def as_table(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    """Conform ``df`` to the schema of table ``name`` followed by ``extra_columns``. Missing table columns are null."""
    return df.to(
        StructType(
            [
                *StructType.fromDDL(SCHEMAS[name]),
                *(df.schema[column] for column in extra_columns),
            ]
        )
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def save_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Write a new version of the output table ``<folder>/<name>`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = next_version_path(spark, f"{folder}/{name}")
    writer_with_success_marker(df).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table written by ``save_table``."""
    return spark.read.parquet(resolve_read_path(spark, f"{folder}/{name}"))
