"""Deduplication and reporting for the image archive, which keeps only the latest arrival of each UID.

Reports cover both archived and overwritten instances. They replace pixel data with its length and digest
before the first shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medweave.functions.dates import parse_dicom_date
from medweave.functions.text import byte_count, empty_to_null, row_fingerprint, sha256
from medweave.operators.ordered import ScalableWindow
from medweave.operators.skew import (
    deduplicate_by_max,
    split_by_key_uniqueness,
    skew_join,
)
from medweave.sources.scratch import materialize

UID = "sop_instance_uid"
STUDY = "study_instance_uid"
ARRIVAL_ORDER = ("received_at", "arrival_id")

SHARED_ATTRIBUTES = (
    "patient_id",
    "patient_name",
    "patient_birth_date",
    "accession_number",
    "manufacturer",
    "manufacturer_model_name",
    "modality",
    "study_date",
    "study_time",
    "referring_physician_name",
    "study_description",
)

# A HyperLogLog sketch of 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
SKETCH_LG_K = 14
_SKETCH_COLUMNS = {"patients": "patient_id", "studies": STUDY, "instances": UID}


def pixel_digest() -> Column:
    """Return the SHA-256 of the pixel data as ``pixel_sha256``, or null if there is no pixel data."""
    return sha256(F.col("pixel_data")).alias("pixel_sha256")


def pixel_bytes() -> Column:
    """Return the size of the pixel data as ``pixel_bytes``, or 0 if there is no pixel data."""
    return byte_count(F.col("pixel_data")).alias("pixel_bytes")


def filter_with_uid(received: DataFrame) -> DataFrame:
    """Return the arrivals with a non-null UID, without validating its format."""
    return received.filter(F.col(UID).isNotNull())


def get_latest_instances(received: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest arrival of each UID, optionally projected to the UID, arrival order and ``columns``."""
    arrivals = received.select(UID, *ARRIVAL_ORDER, *columns) if columns else received
    return deduplicate_by_max(filter_with_uid(arrivals), UID, *ARRIVAL_ORDER)


def deduplicate_by_uid(received: DataFrame) -> DataFrame:
    """Return the same full rows as ``get_latest_instances``, shuffling only those with a duplicate UID."""
    unique_rows, duplicate_rows = split_by_key_uniqueness(
        filter_with_uid(received), UID
    )
    return unique_rows.unionByName(get_latest_instances(duplicate_rows))


def get_instances_to_upsert(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest ``incoming`` row of each UID, if the UID is new or the row is newer than the archived one.

    Only the archive's UID and arrival order columns are read, and pixel data is shuffled only for duplicate UIDs.
    """
    existing = archive.select(
        F.col(UID).alias("held_uid"), F.struct(*ARRIVAL_ORDER).alias("held_order")
    )
    is_superseded = (F.col(UID) == F.col("held_uid")) & (
        F.struct(*ARRIVAL_ORDER) <= F.col("held_order")
    )
    unique_rows, duplicate_rows = split_by_key_uniqueness(
        filter_with_uid(incoming), UID, archive
    )
    return unique_rows.unionByName(
        get_latest_instances(duplicate_rows).join(existing, is_superseded, "left_anti")
    )


def catalog(received: DataFrame) -> DataFrame:
    """Return one row per archived study, linked to the patient's most recent study on an earlier date."""
    archived = get_latest_instances(
        received,
        STUDY,
        "series_instance_uid",
        "patient_id",
        "study_date",
        "modality",
        pixel_bytes(),
    )
    studies = materialize(
        archived.filter(F.col(STUDY).isNotNull())
        .groupBy(STUDY)
        .agg(
            F.min(empty_to_null(F.col("patient_id"))).alias("patient_id"),
            F.min(parse_dicom_date(F.col("study_date"))).alias("study_date"),
            F.array_join(F.sort_array(F.collect_set("modality")), ",").alias(
                "modalities"
            ),
            F.count_distinct("series_instance_uid").alias("series"),
            F.count("*").alias("instances"),
            F.sum("pixel_bytes").alias("pixel_bytes"),
        )
    )
    # Aggregate to one row per patient and day to limit window skew: a test patient may have a large share of studies.
    visit_keys = ["patient_id", "study_date"]
    visits = (
        studies.dropna(subset=visit_keys)
        .groupBy(*visit_keys)
        .agg(F.max(STUDY).alias("study"))
    )
    prior_study = F.lag("study").over(
        Window.partitionBy("patient_id").orderBy("study_date")
    )
    return skew_join(
        studies,
        visits.select(*visit_keys, prior_study.alias("prior_study_uid")),
        visit_keys,
        "left",
    )


def find_inconsistent_exams(received: DataFrame) -> DataFrame:
    """Return one row per archived study and shared attribute with conflicting values. Null counts as a value."""
    archived = get_latest_instances(received, STUDY, *SHARED_ATTRIBUTES).filter(
        F.col(STUDY).isNotNull()
    )
    # Pre-aggregate so that most studies reduce to one row before the unpivot emits a row per attribute.
    combinations = archived.groupBy(STUDY, *SHARED_ATTRIBUTES).count()
    value_counts = (
        combinations.unpivot(
            [STUDY, "count"], list(SHARED_ATTRIBUTES), "attribute", "value"
        )
        .groupBy(STUDY, "attribute", "value")
        .agg(F.sum("count").alias("images"))
    )
    return (
        value_counts.groupBy(STUDY, "attribute")
        .agg(
            F.count("*").alias("variants"),
            F.min_by(
                "value", F.struct(-F.col("images"), F.isnull("value"), "value")
            ).alias("usual_value"),
            (F.sum("images") - F.max("images")).alias("deviating"),
        )
        .filter("variants > 1")
    )


def find_uid_collisions(received: DataFrame) -> DataFrame:
    """Return the UIDs received with more than one patient, study or image, with their overwritten arrival counts."""
    identity_cols = ["patient_id", STUDY, "pixel_sha256"]
    arrivals = (
        filter_with_uid(received)
        .select(UID, *ARRIVAL_ORDER, "patient_id", STUDY, pixel_digest())
        .distinct()
    )
    identities = arrivals.groupBy(UID, *identity_cols).agg(
        F.count("*").alias("count"), F.max(F.struct(*ARRIVAL_ORDER)).alias("last")
    )
    return (
        identities.groupBy(UID)
        .agg(
            F.sum("count").alias("arrivals"),
            F.count("*").alias("identities"),
            F.count_distinct("patient_id").alias("patients"),
            F.max("last").arrival_id.alias("kept_arrival_id"),
            (F.sum("count") - F.max_by("count", "last")).alias("overwritten"),
        )
        .filter("identities > 1")
    )


def hash_arrival_contents(received: DataFrame) -> DataFrame:
    """Return the distinct arrivals that have a UID, with a ``content`` hash of the fields that define a version."""
    content_hash = row_fingerprint(
        "patient_id", "patient_name", STUDY, "study_description", pixel_digest()
    )
    return (
        filter_with_uid(received)
        .select(UID, *ARRIVAL_ORDER, content_hash.alias("content"))
        .distinct()
    )


def versions(content_hashes: DataFrame) -> DataFrame:
    """Build each UID's version history (SCD Type 2) from the output of ``hash_arrival_contents``.

    Consecutive arrivals with the same hash form one version, current from ``valid_from`` to ``valid_to``.
    """
    has_changed = ~F.col("content").eqNullSafe(F.col("previous_content"))
    window = (
        ScalableWindow(content_hashes, UID, *ARRIVAL_ORDER)
        .previous("previous_content", "content")
        .running_sum("version", has_changed.cast("int"))
        .following("next_received_at", "received_at")
    )
    return window.rows.groupBy(UID, F.col("version").cast("int").alias("version")).agg(
        F.min_by("arrival_id", F.struct(*ARRIVAL_ORDER)).alias("arrival_id"),
        F.count("*").alias("arrivals"),
        F.min("received_at").alias("valid_from"),
        F.max_by("next_received_at", F.struct(*ARRIVAL_ORDER)).alias("valid_to"),
    )


def compute_storage_totals(received: DataFrame) -> DataFrame:
    """Roll up the archive's size at each ``level``: per institution and modality, per institution, and in total."""
    archived = get_latest_instances(
        received, "institution_name", "modality", STUDY, "patient_id", pixel_bytes()
    )
    level = (
        F.when(F.grouping("institution_name") == 1, "total")
        .when(F.grouping("modality") == 1, "institution")
        .otherwise("modality")
    )
    totals = archived.rollup("institution_name", "modality").agg(
        level.alias("level"),
        F.count("*").alias("instances"),
        F.count_distinct(STUDY).alias("studies"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("pixel_bytes").alias("pixel_bytes"),
    )
    return totals.select("level", *totals.drop("level").columns)


def find_duplicate_images(received: DataFrame) -> DataFrame:
    """Return the images archived under multiple UIDs, with the bytes used by the redundant copies."""
    archived = get_latest_instances(
        received, STUDY, pixel_digest(), pixel_bytes()
    ).filter("pixel_bytes > 0")
    return (
        archived.groupBy("pixel_sha256")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(STUDY).alias("studies"),
            F.min_by(UID, F.struct(*ARRIVAL_ORDER)).alias("first_uid"),
            (F.sum("pixel_bytes") - F.max("pixel_bytes")).alias("spare_bytes"),
        )
        .filter("copies > 1")
    )


def daily_sketches(received: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the patients, studies and instances received per institution and day."""
    # Sketches ignore the empty string, so every value is given a prefix.
    sketch_aggs = (
        F.hll_sketch_agg(F.concat(F.lit("="), column), SKETCH_LG_K).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    received_on = F.col("received_at").cast("date").alias("received_on")
    return received.groupBy("institution_name", received_on).agg(*sketch_aggs)


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge ``daily_sketches`` rows by ``keys`` and estimate the distinct patients, studies and instances."""
    return sketches.groupBy(*keys).agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        )
    )


def estimate_rolling_counts(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct counts over the trailing ``window_days`` for each institution and day in ``daily_sketches``."""
    keys = ["institution_name", "received_on"]
    window_end_date = F.explode(
        F.sequence("received_on", F.date_add("received_on", window_days - 1))
    )
    exploded = sketches.withColumn("received_on", window_end_date)
    return merge_sketches(
        skew_join(exploded, sketches.select(*keys), keys, "left_semi"), *keys
    )
