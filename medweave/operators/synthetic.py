"""Generate deterministic synthetic imaging instances and exams for testing archives without patient data.

Every value is derived from the seed and the row ID, so the same seed produces the same rows regardless of
partitioning.
"""

import math
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.dicom import (
    ATTRIBUTE_COLUMNS,
    EXAMPLE_UID_ROOT,
    MODALITIES,
    SECONDARY_CAPTURE,
    UidKind,
    generate_uid,
    merge_attributes,
)
from medweave.functions.draws import DeterministicRandom, cycle
from medweave.functions.generic import map_from_dict
from medweave.functions.text import byte_count, parent_folder
from medweave.operators.instances import DEFAULT_SEED, Producer, with_file_meta
from medweave.operators.ordered import with_global_position
from medweave.operators.pixels import normalize_pixels
from medweave.operators.skew import (
    skew_join,
    repartition_by_load,
    estimate_num_partitions,
)
from medweave.sources.scratch import materialize
from medweave.sources.tables import SCHEMAS

DEFAULT_EXAM_SIZE = 4
DEFAULT_IMAGE_FOLDER = "images"
IMAGES_PER_CHUNK = 1_000
BYTES_PER_TASK = 128 * 2**20

_SEXES, _LATERALITIES = ["F", "M"], ["", "L", "R"]
# Number of instances after which the combination of cycling attributes repeats.
_CYCLE_LENGTH = math.lcm(len(_SEXES), len(_LATERALITIES), len(MODALITIES))
# Approximate size of an instance, excluding pixel data.
_ATTRIBUTE_BYTES = 1_000


class Recipe(NamedTuple):
    """Settings that, with the row ID, determine the generated values. Ages are relative to ``as_of``."""

    seed: int = DEFAULT_SEED
    uid_root: str = EXAMPLE_UID_ROOT
    as_of: date = date(2025, 1, 1)
    producer: Producer = Producer()

    def uid(self, kind: UidKind, *row_id: Column) -> Column:
        """Generate a row's UID of the given kind."""
        return generate_uid(self.uid_root, self.seed, kind, *row_id)


def _instance_defaults(
    config: Recipe, cycle_index: Column, *row_id: Column
) -> dict[str, Column | str]:
    """Return defaults for an instance's independent attributes, keyed by DICOM keyword."""
    rng = DeterministicRandom(config.seed, *row_id)
    return {
        "PatientID": rng.letters("PatientID", 10),
        "PatientName": rng.person_name("PatientName"),
        "PatientSex": cycle(_SEXES, cycle_index),
        "PatientBirthDate": rng.birth_day("PatientBirthDate", 20, 100, config.as_of),
        "IssuerOfPatientID": "FAKE INSTITUTION",
        "AccessionNumber": rng.hex_digits("AccessionNumber"),
        "SOPInstanceUID": config.uid(UidKind.INSTANCE, *row_id),
        "SeriesInstanceUID": config.uid(UidKind.SERIES, *row_id),
        "StudyInstanceUID": config.uid(UidKind.STUDY, *row_id),
        "SOPClassUID": SECONDARY_CAPTURE,
        "StudyID": "1",
        "SeriesNumber": "2",
        "InstanceNumber": "3",
        "StudyDate": rng.day("StudyDate", date(1990, 1, 1), date(2022, 1, 1)),
        "StudyTime": "000000.000000",
        "Laterality": cycle(_LATERALITIES, cycle_index),
        "ImageType": "ORIGINAL/PRIMARY",
        "Modality": cycle(MODALITIES, cycle_index),
    }


def _derived_defaults() -> dict[str, Column]:
    """Return defaults derived from other attributes, to be applied after those attributes' overrides."""
    return {
        "InstitutionName": F.concat("issuer_of_patient_id", F.lit(" Clinic 1")),
        "ContentDate": F.col("study_date"),
    }


def _exam_defaults(config: Recipe, exam_id: Column) -> dict[str, Column | str]:
    """Return defaults for the attributes shared by all images in an exam, keyed by DICOM keyword."""
    rng = DeterministicRandom(config.seed, exam_id)
    return {
        "PatientID": rng.hex_digits("exam PatientID"),
        "PatientName": rng.person_name("exam PatientName"),
        "PatientBirthDate": rng.birth_day(
            "exam PatientBirthDate", 45, 90, config.as_of
        ),
        "AccessionNumber": rng.hex_digits("exam AccessionNumber"),
        "StudyInstanceUID": config.uid(UidKind.EXAM, exam_id),
        "StudyDate": rng.day("exam StudyDate", date(2010, 1, 1), date(2022, 1, 1)),
        "StudyTime": rng.time_of_day("exam StudyTime"),
        "StudyDescription": cycle(
            ["XRAY IMAGING", "PET SCAN LEFT SIDE", "SPINAL IMAGING LOWER"], exam_id
        ),
        "ReferringPhysicianName": rng.person_name("exam ReferringPhysicianName"),
        "Modality": cycle(["MG", "XR", "CT"], exam_id),
        "Manufacturer": cycle(["HOLOGIC, INC.", "GE", "SIEMENS"], exam_id),
        "ManufacturerModelName": "Lorad",
    }


def attribute_map(values: Mapping[str, Column | str | None]) -> Column:
    """Build a ``map<string,string>`` column from DICOM keywords to literals or expressions."""
    string_values = {
        keyword: F.lit(value).cast("string") for keyword, value in values.items()
    }
    return map_from_dict(string_values).cast("map<string,string>")


def _apply_defaults(
    df: DataFrame, defaults: Mapping[str, Column | str | None]
) -> DataFrame:
    """Add a column per keyword, using its entry in the ``extra`` map if present (even if null), else the default.

    Applied entries are removed from ``extra``.
    """
    extra = F.col("extra")
    columns = {
        ATTRIBUTE_COLUMNS[keyword]: F.when(
            F.map_contains_key(extra, keyword), extra[keyword]
        ).otherwise(default)
        for keyword, default in defaults.items()
    }
    return df.withColumns(
        columns | {"extra": F.map_filter(extra, lambda key, _: ~key.isin(*defaults))}
    )


def _apply_instance_defaults(
    df: DataFrame, config: Recipe, cycle_index: Column, *row_id: Column
) -> DataFrame:
    """Populate every attribute column that is missing from ``df``."""
    defaults = _instance_defaults(config, cycle_index, *row_id)
    derived = _derived_defaults()
    missing_keywords = [
        keyword for keyword, name in ATTRIBUTE_COLUMNS.items() if name not in df.columns
    ]
    independent = {
        keyword: defaults.get(keyword)
        for keyword in missing_keywords
        if keyword not in derived
    }
    return with_file_meta(
        _apply_defaults(_apply_defaults(df, independent), derived), config.producer
    )


def _join_path_by_position(
    position: Column, df: DataFrame, indexed_paths: DataFrame
) -> DataFrame:
    path_lookup = indexed_paths.select(
        "position", F.col("file_path").alias("image_path")
    )
    return skew_join(
        df.withColumn("position", position), path_lookup, "position", "left"
    ).drop("position")


def assign_images(df: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``image_path``: the image directly under ``image_dir`` at ``image_index`` modulo the image count.

    Images are indexed in path order, and a folder with no images yields null. Only paths are sorted, and a
    folder's paths are never collected into a single task.
    """
    paths = images.select(
        parent_folder(F.col("file_path")).alias("image_dir"), "file_path"
    )
    indexed_paths = with_global_position(paths, "image_dir", "file_path")
    folder_ranges = indexed_paths.groupBy("image_dir").agg(
        F.min("position").alias("first"), F.count("*").alias("size")
    )
    position = F.col("first") + F.col("image_index") % F.col("size")
    return _join_path_by_position(
        position, skew_join(df, folder_ranges, "image_dir", "left"), indexed_paths
    ).drop("first", "size")


def attach_pixels(
    instances: DataFrame,
    images: DataFrame,
    *row_id: Column,
    task_bytes: int = BYTES_PER_TASK,
) -> DataFrame:
    """Join the normalized pixels for each ``image_path``. Each image is normalized only once.

    Spark sizes join tasks by their input, which ignores the pixel data the join adds. The join is therefore salted:
    instances are hashed by ``row_id`` into buckets of about ``task_bytes`` of output, each with a copy of the image.
    """
    image_sizes = images.select(
        F.col("file_path").alias("image_path"),
        byte_count(F.col("pixels")).alias("size"),
    )
    usage_counts = (
        instances.groupBy("image_path").count().join(image_sizes, "image_path", "left")
    )
    load = F.col("count") * (F.zeroifnull("size") + _ATTRIBUTE_BYTES) / task_bytes
    salt_plan = materialize(
        usage_counts.select(
            "image_path",
            load.alias("load"),
            F.least(F.ceil(load), "count").alias("shares"),
        )
    )
    num_partitions = estimate_num_partitions(salt_plan, F.col("load"))

    def repartition_by_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.withColumn("share", salt).withColumn(
            "share", F.concat_ws("/", "share", "image_path")
        )
        return salted_df.drop("load", "shares").repartition(num_partitions, "share")

    # The merge hints prevent a broadcast join, which Spark would choose based on the images' compressed size.
    normalized_images = (
        normalize_pixels(images)
        .withColumnRenamed("file_path", "image_path")
        .join(salt_plan.hint("merge"), "image_path")
    )
    replicated_images = repartition_by_salt(
        normalized_images, F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    ).drop("image_path")
    salted_instances = repartition_by_salt(
        skew_join(instances, salt_plan, "image_path"),
        F.pmod(F.xxhash64(*row_id), "shares"),
    )
    return salted_instances.join(replicated_images.hint("merge"), "share", "left").drop(
        "share"
    )


def generate_instances(
    spark: SparkSession,
    count: int,
    images: DataFrame | None = None,
    config: Recipe = Recipe(),
    image_path: Column | str | None = None,
    **overrides: Column | str | None,
) -> DataFrame:
    """Generate ``count`` standalone instances, keyed by ``instance_no``, each with pixels from one of ``images``.

    Uses the image at ``image_path`` if given, otherwise assigns images round-robin. The path and the ``overrides``,
    which are keyed by DICOM keyword, may be literals or expressions of ``instance_no``. Keywords without a
    dedicated column are kept in the ``extra`` map.
    """
    images = (
        spark.createDataFrame([], SCHEMAS["source_images"])
        if images is None
        else images
    )
    instance_no = F.col("instance_no")
    instances = spark.range(count).toDF("instance_no")
    if image_path is None:
        indexed_paths = with_global_position(images.select("file_path"), "file_path")
        instances = _join_path_by_position(
            F.try_mod(instance_no, F.lit(indexed_paths.count())),
            instances,
            indexed_paths,
        )
    else:
        instances = instances.withColumn("image_path", F.lit(image_path))
    instances_with_pixels = attach_pixels(instances, images, instance_no).withColumn(
        "extra", attribute_map(overrides)
    )
    return _apply_instance_defaults(
        instances_with_pixels, config, instance_no, instance_no
    )


def build_standalone_instances(
    requests: DataFrame, images: DataFrame, config: Recipe = Recipe()
) -> DataFrame:
    """Build a standalone instance, keyed by ``exam_id`` and ``entry_no``, per entry in a request's ``image_paths``.

    Each instance gets that image's pixels, if valid. The request's ``image_attrs`` override the instance defaults.
    """
    entries = requests.select(
        "exam_id",
        F.posexplode("image_paths").alias("entry_no", "image_path"),
        merge_attributes(attribute_map({}), F.col("image_attrs")).alias("extra"),
    )
    # The third ID component prevents UID collisions with the same request's exam images.
    row_id = F.col("exam_id"), F.col("entry_no"), F.lit(0)
    cycle_index = F.pmod("exam_id", F.lit(_CYCLE_LENGTH)) + F.col("entry_no")
    return _apply_instance_defaults(
        attach_pixels(entries, images, *row_id), config, cycle_index, *row_id
    )


def exam_requests(
    spark: SparkSession,
    count: int,
    num_images: int = DEFAULT_EXAM_SIZE,
    image_dir: str = DEFAULT_IMAGE_FOLDER,
    image_paths: list[str] | None = None,
) -> DataFrame:
    """Build requests for ``count`` exams of equal size, using ``image_paths`` if given, otherwise ``image_dir``."""
    return spark.range(count).select(
        F.col("id").alias("exam_id"),
        F.lit(num_images).alias("num_images"),
        F.lit(image_dir).alias("image_dir"),
        F.lit(image_paths).cast("array<string>").alias("image_paths"),
        attribute_map({}).alias("image_attrs"),
    )


def generate_exams(
    requests: DataFrame, config: Recipe = Recipe(), **overrides: Column | str | None
) -> DataFrame:
    """Generate one exam per request, with the twelve attributes shared by its images.

    Precedence is the request's ``image_attrs``, then ``overrides``, then the defaults. Entries for other
    keywords stay in ``extra`` to be applied per image.
    """
    exams = requests.select(
        "exam_id",
        F.coalesce("num_images", F.lit(DEFAULT_EXAM_SIZE)).alias("num_images"),
        F.coalesce("image_dir", F.lit(DEFAULT_IMAGE_FOLDER)).alias("image_dir"),
        "image_paths",
        merge_attributes(attribute_map(overrides), F.col("image_attrs")).alias("extra"),
    )
    return _apply_defaults(exams, _exam_defaults(config, F.col("exam_id")))


def _explode_image_slots(exams: DataFrame, images_per_chunk: int) -> DataFrame:
    """Explode each exam into one row per ``image_index``. Large exams are chunked to parallelize the expansion."""
    chunk_start = F.col("chunk_start")
    last_index = F.col("num_images") - 1
    chunks = exams.filter("num_images > 0").withColumn(
        "chunk_start",
        F.explode(F.sequence(F.lit(0), last_index, F.lit(images_per_chunk))),
    )
    image_indices = F.sequence(
        chunk_start,
        chunk_start + F.least(last_index - chunk_start, F.lit(images_per_chunk - 1)),
    )
    return (
        repartition_by_load(chunks, "exam_id", "chunk_start")
        .withColumn("image_index", F.explode(image_indices))
        .drop("chunk_start")
    )


def assign_exam_images(
    exams: DataFrame, images: DataFrame, images_per_chunk: int = IMAGES_PER_CHUNK
) -> DataFrame:
    """Expand the output of ``generate_exams`` to one row per image, with ``image_index`` and ``image_path``.

    Images are assigned round-robin from the exam's ``image_paths`` if set, otherwise from its ``image_dir``.
    """
    paths = F.col("image_paths")
    exam_images = _explode_image_slots(exams, images_per_chunk).withColumns(
        {
            "listed_path": F.get(paths, F.try_mod("image_index", F.array_size(paths))),
            "image_dir": F.when(paths.isNull(), F.col("image_dir")),
        }
    )
    assigned_df = assign_images(exam_images.drop("image_paths"), images).drop(
        "image_dir"
    )
    return assigned_df.withColumn(
        "image_path", F.coalesce("listed_path", "image_path")
    ).drop("listed_path")


def expand_exams(
    exams: DataFrame, images: DataFrame, config: Recipe = Recipe()
) -> DataFrame:
    """Expand the output of ``generate_exams`` into complete instances, keyed by ``exam_id`` and ``image_index``.

    Attribute precedence is the overrides, then the exam, then the instance defaults. Cycling attributes
    continue across exams rather than restarting.
    """
    row_id = F.col("exam_id"), F.col("image_index")
    cycle_index = F.pmod("exam_id", F.lit(_CYCLE_LENGTH)) * F.col("num_images") + F.col(
        "image_index"
    )
    instances = attach_pixels(
        materialize(assign_exam_images(exams, images)), images, *row_id
    )
    return _apply_instance_defaults(instances, config, cycle_index, *row_id).drop(
        "num_images"
    )
