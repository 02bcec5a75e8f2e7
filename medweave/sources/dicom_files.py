"""Conversion between instance table rows and DICOM files."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from medweave.functions.dicom import (
    ATTRIBUTE_COLUMNS,
    EXPLICIT_VR_LITTLE_ENDIAN,
    IMPLICIT_VR_LITTLE_ENDIAN,
)
from medweave.functions.generic import map_from_dict
from medweave.operators.instances import Producer
from medweave.sources import dicom_format
from medweave.sources.dicom_format import DATA_ELEMENTS, META_ELEMENTS, Element
from medweave.sources.listing import scan_files

# These attributes have no dedicated column and are stored in the ``extra`` map.
EXTRA_KEYWORDS = ("BodyPartExamined", "ViewPosition")
# Standard tags and value representations (VRs) of additional keywords commonly needed in test data.
COMMON_KEYWORDS = {"KVP": (0x0018_0060, "DS"), "ImageComments": (0x0020_4000, "LT")}

_COLUMNS = [name for name in DATA_ELEMENTS if name not in EXTRA_KEYWORDS]
_ARROW_TYPES_BY_VR = {"US": pa.int32(), "OB": pa.binary()}


def transfer_syntax() -> Column:
    """Return the transfer syntax to write: implicit VR if the file metadata specifies it, otherwise explicit VR.

    The instance's encoding flags are ignored.
    """
    is_implicit = F.col("file_meta.transfer_syntax_uid") == IMPLICIT_VR_LITTLE_ENDIAN
    return F.when(is_implicit, IMPLICIT_VR_LITTLE_ENDIAN).otherwise(
        EXPLICIT_VR_LITTLE_ENDIAN
    )


def lost_keys(
    attributes: Column, keywords: Mapping[str, Element] | None = None
) -> Column:
    """Return the sorted, comma-separated map keys that cannot be encoded (unknown keyword or oversized value)."""
    keywords = keywords or {}
    known_keywords = [*ATTRIBUTE_COLUMNS, *EXTRA_KEYWORDS, *keywords]
    long_vr_keywords = [
        keyword for keyword, (_, vr) in keywords.items() if dicom_format.is_long_vr(vr)
    ]

    def is_unencodable(key: Column, value: Column) -> Column:
        within_limit = key.isin(long_vr_keywords) | (
            F.octet_length(value) <= dicom_format.MAX_SHORT_VALUE
        )
        return value.isNotNull() & ~(key.isin(known_keywords) & within_limit)

    return F.concat_ws(
        ",", F.sort_array(F.map_keys(F.map_filter(attributes, is_unencodable)))
    )


def encode_dicom_file(
    producer: Producer = Producer(), keywords: Mapping[str, Element] | None = None
) -> Column:
    """Encode an instance as DICOM file bytes, including any additional text ``keywords`` from its ``extra`` map.

    Values are written as is, even if malformed. Nulls are omitted.
    """
    elements = DATA_ELEMENTS | dict(keywords or {})

    @F.arrow_udf("binary")
    def encode_udf(instances: pa.Array) -> pa.Array:
        return dicom_format.encode(
            dict(zip(instances.type.names, instances.flatten())), elements
        )

    return encode_udf(
        F.struct(
            F.coalesce("sop_class_uid", "file_meta.media_storage_sop_class_uid").alias(
                "media_storage_sop_class_uid"
            ),
            F.col("sop_instance_uid").alias("media_storage_sop_instance_uid"),
            transfer_syntax().alias("transfer_syntax_uid"),
            *(F.lit(value).alias(name) for name, value in producer._asdict().items()),
            *_COLUMNS,
            *(
                F.col("extra")[keyword].alias(keyword)
                for keyword in elements
                if keyword not in _COLUMNS
            ),
        )
    )


def _decode_or_error(
    content: Column, decoder: Callable[[bytes], dict], fields: dict[str, pa.DataType]
) -> Column:
    result_type = pa.struct({"fault": pa.string()} | fields)

    def try_decode(content: bytes) -> dict:
        try:
            return decoder(content)
        except ValueError as error:
            return {"fault": str(error)}

    @F.arrow_udf(from_arrow_type(result_type))
    def decode_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [try_decode(content.as_py() or b"") for content in contents], result_type
        )

    return decode_udf(content)


def parse_file_header(content: Column) -> Column:
    """Parse the file metadata and header ``length`` into a struct, for any transfer syntax.

    ``length`` is the number of bytes before the data set. Parse errors are reported in the ``fault`` field.
    """

    def decode_header(content: bytes) -> dict:
        meta, length = dicom_format.decode_file_header(content)
        return meta | {"length": length}

    return _decode_or_error(
        content,
        decode_header,
        dict.fromkeys(META_ELEMENTS, pa.string()) | {"length": pa.int32()},
    )


def parse_file_elements(
    content: Column, elements: Mapping[str, Element] = DATA_ELEMENTS
) -> Column:
    """Parse the file metadata and the given ``elements`` into a struct, reporting errors in its ``fault`` field."""
    fields = {
        name: _ARROW_TYPES_BY_VR.get(vr, pa.string())
        for name, (_, vr) in (META_ELEMENTS | dict(elements)).items()
    }
    return _decode_or_error(
        content, lambda content: dicom_format.decode(content, elements), fields
    )


def scan_dicom_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory recursively, returning each ``file_path`` with its parsed instance or an error in ``fault``.

    Elements outside the instance table schema are skipped. Compressed pixel data is reported as an error.
    """
    decoded_df = scan_files(spark, directory, F.lit(True)).withColumn(
        "decoded", parse_file_elements(F.col("body"))
    )
    files_df = decoded_df.withColumn(
        "decoded",
        F.col("decoded").withField("fault", F.coalesce("fault", "decoded.fault")),
    )
    is_readable = F.isnull("fault")
    extra = map_from_dict({keyword: F.col(keyword) for keyword in EXTRA_KEYWORDS})
    return files_df.select("file_path", "decoded.*").select(
        "file_path",
        "fault",
        *_COLUMNS,
        F.when(is_readable, F.struct(*META_ELEMENTS)).alias("file_meta"),
        (F.col("transfer_syntax_uid") == IMPLICIT_VR_LITTLE_ENDIAN).alias(
            "is_implicit_vr"
        ),
        F.when(is_readable, True).alias("is_little_endian"),
        F.map_filter(extra, lambda _, value: value.isNotNull()).alias("extra"),
    )
