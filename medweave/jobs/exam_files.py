"""Write synthetic exams as DICOM test files, including custom attributes where the format allows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medweave.functions.dicom import merge_attributes
from medweave.operators.synthetic import (
    Recipe,
    attribute_map,
    expand_exams,
    generate_exams,
)
from medweave.sources.dicom_files import COMMON_KEYWORDS, encode_dicom_file, lost_keys
from medweave.sources.dicom_format import Element
from medweave.sources.files import write_files_lazily
from medweave.sources.tables import save_table


def save_exam_files(
    requests: DataFrame,
    images: DataFrame,
    output: str,
    config: Recipe = Recipe(),
    keywords: Mapping[str, Element] = COMMON_KEYWORDS,
    **overrides: Column | str | None,
) -> DataFrame:
    """Write each image of each requested exam to ``<output>/files/<exam_id>/<image_index>.dcm``.

    Paths use the exam ID and image index rather than the UID, so overrides that produce duplicate UIDs do not
    overwrite files. In addition to the standard attributes, each text attribute in ``keywords`` is written with its
    configured tag and value representation. Unknown or oversized overrides are omitted and listed in ``lost_keys``
    for the affected files.

    Returns the ``<output>/saved`` table: ``(exam_id, image_index, file_path, sop_instance_uid, lost_keys, size)``.
    """
    requested_attributes = merge_attributes(
        attribute_map(overrides), F.col("image_attrs")
    )
    lost_keys_by_exam = requests.select(
        "exam_id", lost_keys(requested_attributes, keywords).alias("lost_keys")
    )
    exams = generate_exams(requests, config, **overrides).join(
        lost_keys_by_exam, "exam_id"
    )
    files = expand_exams(exams, images, config).select(
        "exam_id",
        "image_index",
        F.format_string("%d/%d.dcm", "exam_id", "image_index").alias("file_path"),
        "sop_instance_uid",
        "lost_keys",
        encode_dicom_file(config.producer, keywords).alias("body"),
    )
    files_with_size = files.withColumn("size", F.length("body"))
    return save_table(
        write_files_lazily(files_with_size, f"{output}/files", "file_path"),
        output,
        "saved",
    )
