"""DICOM constants and helpers for UIDs and attribute maps."""

import re
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from medweave.functions.text import is_full_match

# UIDs defined by the DICOM standard.
SECONDARY_CAPTURE = "1.2.840.10008.5.1.4.1.1.7"
IMPLICIT_VR_LITTLE_ENDIAN = "1.2.840.10008.1.2"
EXPLICIT_VR_LITTLE_ENDIAN = "1.2.840.10008.1.2.1"
EXPLICIT_VR_BIG_ENDIAN = "1.2.840.10008.1.2.2"

# Standard modality codes. Generated instances cycle through them in this order.
MODALITIES = (
    "CR CT MR US OT BI CD DD DG ES LS PT RG ST TG XA RF RTIMAGE RTDOSE RTSTRUCT RTPLAN RTRECORD "
    "HC DX NM MG IO PX GM SM XC PR AU EPS HD SR IVUS OP SMR"
).split()

# Maps DICOM keywords to column names for attributes that have a dedicated column.
ATTRIBUTE_COLUMNS = {
    "SOPInstanceUID": "sop_instance_uid",
    "SeriesInstanceUID": "series_instance_uid",
    "StudyInstanceUID": "study_instance_uid",
    "SOPClassUID": "sop_class_uid",
    "PatientID": "patient_id",
    "PatientName": "patient_name",
    "PatientSex": "patient_sex",
    "PatientBirthDate": "patient_birth_date",
    "IssuerOfPatientID": "issuer_of_patient_id",
    "InstitutionName": "institution_name",
    "AccessionNumber": "accession_number",
    "StudyID": "study_id",
    "SeriesNumber": "series_number",
    "InstanceNumber": "instance_number",
    "StudyDate": "study_date",
    "StudyTime": "study_time",
    "ContentDate": "content_date",
    "Laterality": "laterality",
    "ImageType": "image_type",
    "Modality": "modality",
    "Manufacturer": "manufacturer",
    "ManufacturerModelName": "manufacturer_model_name",
    "ReferringPhysicianName": "referring_physician_name",
    "StudyDescription": "study_description",
}

# The OID arc reserved for examples. Production data needs the organisation's own root.
EXAMPLE_UID_ROOT = "2.999"
MAX_UID_LENGTH = 64

_UID_PATTERN = r"(?:0|[1-9][0-9]*+)(?:\.(?:0|[1-9][0-9]*+))++"
_MAX_ID_DIGITS = len(str(2**64))


class UidKind(IntEnum):
    """The entity type a generated UID identifies. Each kind has its own prefix to prevent collisions."""

    INSTANCE = 1
    SERIES = 2
    STUDY = 3
    EXAM = 4
    REKEYED = 5


def is_valid_uid(uid: Column) -> Column:
    """Check that a UID has two or more dot-separated numbers, no leading zeros and at most 64 characters."""
    return F.coalesce(
        (F.length(uid) <= MAX_UID_LENGTH) & is_full_match(uid, _UID_PATTERN),
        F.lit(False),
    )


def is_filename_safe_uid(uid: Column) -> Column:
    """Check that a UID, valid or not, is a safe file name: up to 64 digits and dots, starting with a digit."""
    return is_full_match(uid, f"[0-9][0-9.]{{0,{MAX_UID_LENGTH - 1}}}").eqNullSafe(True)


def build_uid_prefix(root: str, seed: int, kind: UidKind) -> str:
    """Build the prefix shared by all UIDs with the given root, seed and kind."""
    prefix = f"{root}.{seed}.{kind.value}"
    if not re.fullmatch(_UID_PATTERN, prefix):
        raise ValueError(
            f"root {root!r} and seed {seed!r} do not form a dotted decimal"
        )
    return prefix


def generate_uid(root: str, seed: int, kind: UidKind, *row_id: Column) -> Column:
    """Generate a unique UID by appending each part of the row ID to the UID prefix.

    Negative IDs are formatted as unsigned 64-bit integers, so any ID yields a valid UID. The job
    fails if a UID exceeds the maximum length.
    """
    prefix = build_uid_prefix(root, seed, kind)
    uid = F.concat_ws(
        ".",
        F.lit(prefix),
        *(F.conv(F.hex(part.cast("long")), 16, 10) for part in row_id),
    )
    if len(prefix) + len(row_id) * (1 + _MAX_ID_DIGITS) <= MAX_UID_LENGTH:
        return uid
    error_message = F.concat(F.lit("the UID root leaves too little room for "), uid)
    return F.when(F.length(uid) <= MAX_UID_LENGTH, uid).otherwise(
        F.raise_error(error_message)
    )


def _coalesce_attributes(attributes: Column) -> Column:
    """Replace a null attribute map with an empty map."""
    return F.coalesce(attributes, F.create_map().cast("map<string,string>"))


def merge_attributes(defaults: Column, overrides: Column) -> Column:
    """Merge two attribute maps. Overrides take precedence even when their value is null."""
    overrides = _coalesce_attributes(overrides)
    remaining_defaults = F.map_filter(
        _coalesce_attributes(defaults),
        lambda key, _: ~F.map_contains_key(overrides, key),
    )
    return F.map_concat(remaining_defaults, overrides)


def format_attributes(attributes: Column) -> Column:
    """Format a map as ``;``-separated ``key=value`` pairs sorted by key. Null values appear as just ``key``."""
    entries = F.array_sort(F.map_entries(attributes))
    return F.concat_ws(
        ";",
        F.transform(entries, lambda entry: F.concat_ws("=", entry.key, entry.value)),
    )
