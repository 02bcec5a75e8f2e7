"""File metadata, validation and UID regeneration for DataFrames of DICOM instances."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.dates import parse_dicom_date
from medweave.functions.dicom import (
    EXAMPLE_UID_ROOT,
    EXPLICIT_VR_BIG_ENDIAN,
    EXPLICIT_VR_LITTLE_ENDIAN,
    IMPLICIT_VR_LITTLE_ENDIAN,
    MODALITIES,
    SECONDARY_CAPTURE,
    UidKind,
    generate_uid,
    is_valid_uid,
    build_uid_prefix,
)
from medweave.functions.text import empty_to_null
from medweave.operators.skew import split_by_key_uniqueness

DEFAULT_SEED = 42


class Producer(NamedTuple):
    """File metadata fields that identify the software that created an instance."""

    implementation_version_name: str = "MEDWEAVE"
    implementation_class_uid: str = f"{EXAMPLE_UID_ROOT}.0"
    source_application_entity_title: str = "MEDWEAVE"


def with_file_meta(instances: DataFrame, producer: Producer = Producer()) -> DataFrame:
    """Set new ``file_meta`` and encoding flags on each instance.

    The SOP class and transfer syntax are constants and both flags are set to true, regardless of existing values.
    """
    file_meta = F.struct(
        F.lit(SECONDARY_CAPTURE).alias("media_storage_sop_class_uid"),
        F.col("sop_instance_uid").alias("media_storage_sop_instance_uid"),
        F.lit(EXPLICIT_VR_LITTLE_ENDIAN).alias("transfer_syntax_uid"),
        *(F.lit(value).alias(name) for name, value in producer._asdict().items()),
    )
    return instances.withColumns(
        {
            "file_meta": file_meta,
            "is_implicit_vr": F.lit(True),
            "is_little_endian": F.lit(True),
        }
    )


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate redelivered arrivals by ``arrival_id``. Pixel data is shuffled only for duplicated keys."""
    unique_rows, duplicate_rows = split_by_key_uniqueness(arrivals, "arrival_id")
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["arrival_id"]))


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid instance must satisfy, keyed by fault name. A null result counts as a failure."""
    uid = F.col("sop_instance_uid")
    transfer_syntax = F.col("file_meta.transfer_syntax_uid")
    expected_bits = F.col("pixel_rows").cast("double") * F.col("pixel_columns")
    expected_bits = expected_bits * F.col("samples_per_pixel") * F.col("bits_allocated")
    conflicting_syntax = F.when(
        F.col("is_implicit_vr"), EXPLICIT_VR_LITTLE_ENDIAN
    ).when(~F.col("is_implicit_vr"), IMPLICIT_VR_LITTLE_ENDIAN)
    return {
        "uid": is_valid_uid(uid),
        "patient": F.col("patient_id") != "",
        "study": F.col("study_instance_uid") != "",
        "date": parse_dicom_date(F.col("study_date")).isNotNull(),
        "modality": F.col("modality").isin(MODALITIES),
        "pixels": F.isnull("pixel_data")
        | (F.length("pixel_data") == expected_bits / 8),
        "meta": F.col("file_meta.media_storage_sop_instance_uid") == uid,
        "encoding": F.coalesce(transfer_syntax != conflicting_syntax, F.lit(True)),
    }


def check_instances(arrivals: DataFrame) -> DataFrame:
    """Deduplicate and validate arrivals, adding ``faults`` (comma-separated failed rules) and a ``valid`` flag."""
    faults = F.concat_ws(
        ",",
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in _validation_rules().items()
        ),
    )
    return (
        deduplicate_arrivals(arrivals)
        .withColumn("faults", faults)
        .withColumn("valid", F.col("faults") == "")
    )


def _find_unused_uid_component(arrivals: DataFrame, prefix: str) -> int:
    """Return the smallest non-negative integer that no input UID uses as the component following ``prefix``."""
    uids = arrivals.select(
        F.explode(
            F.array("sop_instance_uid", "series_instance_uid", "study_instance_uid")
        ).alias("uid")
    )
    component = (
        F.substring_index(F.substr("uid", F.lit(len(prefix) + 2)), ".", 1)
        .try_cast("int")
        .cast("long")
    )
    used_components = (
        uids.filter(F.col("uid").startswith(f"{prefix}."))
        .select(component.alias("id"))
        .filter("id >= 0")
        .distinct()
    )
    candidates = (
        used_components.select(F.col("id") + 1)
        .toDF("id")
        .union(arrivals.sparkSession.range(1))
    )
    return (
        candidates.join(used_components, "id", "left_anti").agg(F.min("id")).first()[0]
    )


def regenerate_uids(
    arrivals: DataFrame,
    root: str = EXAMPLE_UID_ROOT,
    seed: int = DEFAULT_SEED,
    producer: Producer = Producer(),
) -> DataFrame:
    """Deduplicate arrivals and assign each a new ``sop_instance_uid`` and matching file metadata, keeping ``old_uid``.

    New UIDs end in the arrival id and use a prefix that is absent from the input, so they cannot collide with
    input UIDs, even those regenerated earlier with the same seed. The data is not re-encoded, so any existing
    transfer syntax is preserved and the two encoding flags are derived from it.
    """
    unused_component = _find_unused_uid_component(
        arrivals, build_uid_prefix(root, seed, UidKind.REKEYED)
    )
    new_uid = generate_uid(
        root, seed, UidKind.REKEYED, F.lit(unused_component), F.col("arrival_id")
    )
    transfer_syntax = F.coalesce(
        empty_to_null(F.col("file_meta.transfer_syntax_uid")),
        F.lit(EXPLICIT_VR_LITTLE_ENDIAN),
    )
    rekeyed = deduplicate_arrivals(arrivals).withColumns(
        {
            "old_uid": F.col("sop_instance_uid"),
            "sop_instance_uid": new_uid,
            "_syntax": transfer_syntax,
        }
    )
    encoding_cols = {
        "file_meta": F.col("file_meta").withField(
            "transfer_syntax_uid", F.col("_syntax")
        ),
        "is_implicit_vr": F.col("_syntax") == IMPLICIT_VR_LITTLE_ENDIAN,
        "is_little_endian": F.col("_syntax") != EXPLICIT_VR_BIG_ENDIAN,
    }
    return with_file_meta(rekeyed, producer).withColumns(encoding_cols).drop("_syntax")
