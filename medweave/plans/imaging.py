"""Queries for generating synthetic imaging data and for processing received and archived instances."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dates import timestamp_ntz_literal
from medweave.functions.dicom import (
    EXAMPLE_UID_ROOT,
    UidKind,
    format_attributes,
    merge_attributes,
)
from medweave.jobs import exam_files
from medweave.jobs.archive import Archive, VersionHistory
from medweave.jobs.dicom_files import export_instances
from medweave.operators import archive, instances, pixels, synthetic
from medweave.operators.instances import DEFAULT_SEED, Producer
from medweave.operators.synthetic import Recipe
from medweave.sources.dicom_files import COMMON_KEYWORDS, parse_file_elements
from medweave.sources.dicom_format import DATA_ELEMENTS
from medweave.sources.files import read_files
from medweave.sources.scratch import new_scratch_folder
from medweave.sources.tables import read_table, save_table

ARCHIVE_CUTOVER = datetime(2025, 3, 15)
INSTANCES_PER_POOL_IMAGE = 10
SITE_ATTRIBUTES = {"IssuerOfPatientID": "TEST NETWORK"}


def _read_source_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_images")


def _read_exam_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_requests")


def _read_received_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "received_instances")


def _split_at_cutover(
    received: DataFrame, cutover: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutover = F.col("received_at") < timestamp_ntz_literal(cutover)
    return received.filter(is_before_cutover), received.filter(~is_before_cutover)


def normalize_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DICOM pixel attributes and pixel data for each source image."""
    return pixels.normalize_pixels(_read_source_images(spark, data_dir))


def pixel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel intensity statistics for each source image to detect blank or saturated images."""
    return pixels.compute_intensity_profiles(_read_source_images(spark, data_dir))


def exam_uids(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Generate the default study UID for each exam request, used when the request does not specify one."""
    uid = recipe.uid(UidKind.EXAM, F.col("exam_id")).alias("study_instance_uid")
    return _read_exam_requests(spark, data_dir).select("exam_id", uid)


def request_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each exam request's attributes with the site defaults. Request values take precedence."""
    merged = merge_attributes(
        synthetic.attribute_map(SITE_ATTRIBUTES), F.col("image_attrs")
    )
    return _read_exam_requests(spark, data_dir).select(
        "exam_id", format_attributes(merged).alias("attributes")
    )


def image_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source image assigned to each image index of each requested exam."""
    exams = synthetic.generate_exams(_read_exam_requests(spark, data_dir))
    return synthetic.assign_exam_images(
        exams, _read_source_images(spark, data_dir)
    ).select("exam_id", "image_index", "image_path")


def generate_instances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Generate ten standalone synthetic instances per source image. Writes all columns to ``instances``."""
    images = _read_source_images(spark, data_dir)
    instance_count = INSTANCES_PER_POOL_IMAGE * images.count()
    generated = synthetic.generate_instances(
        spark, instance_count, images, recipe, **SITE_ATTRIBUTES
    )
    return save_table(
        generated, output or new_scratch_folder(spark), "instances"
    ).select(
        "instance_no",
        "image_path",
        "patient_sex",
        "laterality",
        "modality",
        "institution_name",
        "sop_class_uid",
        "file_meta.transfer_syntax_uid",
        "patient_id",
        "accession_number",
        "study_date",
        "content_date",
        "patient_birth_date",
        "sop_instance_uid",
        "series_instance_uid",
        "study_instance_uid",
    )


def generate_exams(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Generate the exam-level attributes shared by all images of each requested exam. Writes ``exams``."""
    exams = synthetic.generate_exams(_read_exam_requests(spark, data_dir), recipe)
    return save_table(exams, output or new_scratch_folder(spark), "exams").select(
        "exam_id",
        "num_images",
        "modality",
        "manufacturer",
        "study_description",
        "manufacturer_model_name",
        "patient_id",
        "accession_number",
        "patient_name",
        "referring_physician_name",
        "patient_birth_date",
        "study_date",
        "study_time",
        "study_instance_uid",
        format_attributes(F.col("extra")).alias("other_attrs"),
    )


def exam_instances(
    spark: SparkSession, data_dir: str, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return all attributes of each exam request's synthetic instances, replacing pixel data with its hash."""
    exams = synthetic.generate_exams(_read_exam_requests(spark, data_dir), recipe)
    generated = synthetic.expand_exams(
        exams, _read_source_images(spark, data_dir), recipe
    )
    flattened = generated.select("*", "file_meta.*", archive.pixel_digest()).drop(
        "file_meta", "pixel_data"
    )
    return flattened.withColumn("extra", format_attributes(F.col("extra")))


def generate_exam_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Generate the synthetic instances for each exam request. Writes all columns to ``instances``."""
    exams = synthetic.generate_exams(_read_exam_requests(spark, data_dir), recipe)
    generated = synthetic.expand_exams(
        exams, _read_source_images(spark, data_dir), recipe
    )
    return save_table(
        generated, output or new_scratch_folder(spark), "instances"
    ).select(
        "exam_id",
        "image_index",
        "image_path",
        F.length("pixel_data").cast("long").alias("pixel_bytes"),
        "modality",
        "institution_name",
        "patient_id",
        "study_date",
        "content_date",
        "study_instance_uid",
        "sop_instance_uid",
    )


def wrap_chosen_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Build a standalone synthetic instance for each image listed in a request. Writes all columns to ``instances``."""
    generated = synthetic.build_standalone_instances(
        _read_exam_requests(spark, data_dir),
        _read_source_images(spark, data_dir),
        recipe,
    )
    return save_table(
        generated, output or new_scratch_folder(spark), "instances"
    ).select(
        "exam_id",
        "entry_no",
        "image_path",
        "photometric_interpretation",
        "pixel_rows",
        "pixel_columns",
        archive.pixel_digest(),
        "institution_name",
        "study_time",
        "manufacturer",
        "patient_id",
        "sop_instance_uid",
        "file_meta.media_storage_sop_instance_uid",
    )


def export_dicom_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest arrival per UID as a DICOM file in ``files``; return the log with any written content."""
    output = output or new_scratch_folder(spark)
    export_log = export_instances(_read_received_instances(spark, data_dir), output)
    is_written = F.isnotnull("file_name")
    files = read_files(
        export_log.filter(is_written), f"{output}/files", "file_name"
    ).withColumnRenamed("body", "content")
    return files.drop("fault").unionByName(
        export_log.filter(~is_written), allowMissingColumns=True
    )


def save_exam_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Write each requested exam as DICOM test files at 120 kV; return each file and its missing keywords."""
    output = output or new_scratch_folder(spark)
    manifest = exam_files.save_exam_files(
        _read_exam_requests(spark, data_dir),
        _read_source_images(spark, data_dir),
        output,
        recipe,
        KVP="120",
    )
    elements_to_parse = {
        "BodyPartExamined": DATA_ELEMENTS["BodyPartExamined"]
    } | COMMON_KEYWORDS
    files = read_files(
        manifest.drop("sop_instance_uid"), f"{output}/files", size=F.col("size")
    )
    return files.withColumn(
        "held", parse_file_elements(F.col("body"), elements_to_parse)
    ).select(
        "exam_id",
        "image_index",
        F.col("held.BodyPartExamined").alias("body_part_examined"),
        F.col("held.KVP").alias("kvp"),
        F.col("held.ImageComments").alias("image_comments"),
        "lost_keys",
        F.col("body").alias("content"),
    )


def fresh_file_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file metadata and encoding flags assigned to each received instance when it is rewritten."""
    arrivals = (
        _read_received_instances(spark, data_dir)
        .select("arrival_id", archive.UID)
        .distinct()
    )
    return instances.with_file_meta(arrivals).select(
        "arrival_id", "file_meta.*", "is_implicit_vr", "is_little_endian"
    )


def rekey_instances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    root: str = EXAMPLE_UID_ROOT,
    seed: int = DEFAULT_SEED,
    producer: Producer = Producer(),
) -> DataFrame:
    """Assign a new UID to each received instance so resending it does not overwrite data. Writes ``instances``."""
    rekeyed = instances.regenerate_uids(
        _read_received_instances(spark, data_dir), root, seed, producer
    )
    return save_table(rekeyed, output or new_scratch_folder(spark), "instances").select(
        "arrival_id",
        "old_uid",
        F.col(archive.UID).alias("new_uid"),
        "study_instance_uid",
        "file_meta.media_storage_sop_instance_uid",
        "file_meta.media_storage_sop_class_uid",
        "file_meta.transfer_syntax_uid",
        "is_implicit_vr",
        "is_little_endian",
    )


def validate_instances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each received instance's validation errors. Writes ``instances``, partitioned as accepted or quarantined."""
    validation_status = F.when(F.col("valid"), "accepted").otherwise("quarantined")
    validated = instances.check_instances(
        _read_received_instances(spark, data_dir)
    ).withColumn("verdict", validation_status)
    saved = save_table(
        validated, output or new_scratch_folder(spark), "instances", "verdict"
    )
    return saved.select("arrival_id", "valid", "faults")


def archive_instances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: datetime = ARCHIVE_CUTOVER,
) -> DataFrame:
    """Archive the arrivals before ``cutover``, upsert the remaining arrivals, and return the current archive."""
    instance_archive = Archive(spark, output or new_scratch_folder(spark))
    for batch in _split_at_cutover(_read_received_instances(spark, data_dir), cutover):
        instance_archive.merge(batch)
    return instance_archive.table.current(
        "arrival_id",
        "received_at",
        "patient_id",
        archive.STUDY,
        "study_description",
        archive.pixel_digest(),
    )


def archive_version_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutover: datetime = ARCHIVE_CUTOVER,
) -> DataFrame:
    """Return each instance version with its validity interval (SCD Type 2). Writes and updates ``history``."""
    history = VersionHistory(spark, output or new_scratch_folder(spark))
    for batch in _split_at_cutover(_read_received_instances(spark, data_dir), cutover):
        history.merge(batch)
    return history.table.current()


def study_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per archived exam, linked to the patient's previous exam. Writes ``catalog``."""
    return save_table(
        archive.catalog(_read_received_instances(spark, data_dir)),
        output or new_scratch_folder(spark),
        "catalog",
    )


def exam_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exams whose images have conflicting values for an exam-level attribute."""
    return archive.find_inconsistent_exams(_read_received_instances(spark, data_dir))


def uid_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UIDs shared by different images, where upserting by UID silently overwrites data."""
    return archive.find_uid_collisions(_read_received_instances(spark, data_dir))


def archive_storage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archive size by institution and modality, with subtotals and a grand total."""
    return archive.compute_storage_totals(_read_received_instances(spark, data_dir))


def rekeyed_image_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate images stored under different UIDs and report the storage used by the duplicates."""
    return archive.find_duplicate_images(_read_received_instances(spark, data_dir))


def approx_archive_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate rolling 7-day patient, exam and instance counts per institution. Writes ``daily_sketches``."""
    sketches = archive.daily_sketches(_read_received_instances(spark, data_dir))
    return archive.estimate_rolling_counts(
        save_table(sketches, output or new_scratch_folder(spark), "daily_sketches")
    )
