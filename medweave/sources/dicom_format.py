"""DICOM file encoding and decoding for the instance table attributes, in implicit or explicit VR little endian."""

import struct
from collections.abc import Callable, Container, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyarrow import compute

from medweave.functions.dicom import (
    EXPLICIT_VR_LITTLE_ENDIAN,
    IMPLICIT_VR_LITTLE_ENDIAN,
)

# Standard tag and value representation (VR) of each attribute, in the ascending tag order that DICOM requires.
META_ELEMENTS = {
    "media_storage_sop_class_uid": (0x0002_0002, "UI"),
    "media_storage_sop_instance_uid": (0x0002_0003, "UI"),
    "transfer_syntax_uid": (0x0002_0010, "UI"),
    "implementation_class_uid": (0x0002_0012, "UI"),
    "implementation_version_name": (0x0002_0013, "SH"),
    "source_application_entity_title": (0x0002_0016, "AE"),
}
DATA_ELEMENTS = {
    "image_type": (0x0008_0008, "CS"),
    "sop_class_uid": (0x0008_0016, "UI"),
    "sop_instance_uid": (0x0008_0018, "UI"),
    "study_date": (0x0008_0020, "DA"),
    "content_date": (0x0008_0023, "DA"),
    "study_time": (0x0008_0030, "TM"),
    "accession_number": (0x0008_0050, "SH"),
    "modality": (0x0008_0060, "CS"),
    "manufacturer": (0x0008_0070, "LO"),
    "institution_name": (0x0008_0080, "LO"),
    "referring_physician_name": (0x0008_0090, "PN"),
    "study_description": (0x0008_1030, "LO"),
    "manufacturer_model_name": (0x0008_1090, "LO"),
    "patient_name": (0x0010_0010, "PN"),
    "patient_id": (0x0010_0020, "LO"),
    "issuer_of_patient_id": (0x0010_0021, "LO"),
    "patient_birth_date": (0x0010_0030, "DA"),
    "patient_sex": (0x0010_0040, "CS"),
    "BodyPartExamined": (0x0018_0015, "CS"),
    "ViewPosition": (0x0018_5101, "CS"),
    "study_instance_uid": (0x0020_000D, "UI"),
    "series_instance_uid": (0x0020_000E, "UI"),
    "study_id": (0x0020_0010, "SH"),
    "series_number": (0x0020_0011, "IS"),
    "instance_number": (0x0020_0013, "IS"),
    "laterality": (0x0020_0060, "CS"),
    "samples_per_pixel": (0x0028_0002, "US"),
    "photometric_interpretation": (0x0028_0004, "CS"),
    "planar_configuration": (0x0028_0006, "US"),
    "pixel_rows": (0x0028_0010, "US"),
    "pixel_columns": (0x0028_0011, "US"),
    "bits_allocated": (0x0028_0100, "US"),
    "bits_stored": (0x0028_0101, "US"),
    "high_bit": (0x0028_0102, "US"),
    "pixel_representation": (0x0028_0103, "US"),
    "pixel_data": (0x7FE0_0010, "OB"),
}

# Additional tags, delimiters and character sets defined by the DICOM standard.
_META_LENGTH = 0x0002_0000
_META_VERSION = 0x0002_0001
_CHARACTER_SET = 0x0008_0005
_META_GROUP = 0x0002
_ITEM_GROUP = 0xFFFE
_ITEM_END = 0xFFFE_E00D
_SEQUENCE_END = 0xFFFE_E0DD
_UNDEFINED_LENGTH = 0xFFFF_FFFF
_PREFIX = bytes(128) + b"DICM"
_META_MARK = struct.pack("<H", _META_GROUP)
_LONG_FORMS = frozenset(b"OB OD OF OL OV OW SQ SV UC UN UR UT UV".split())
_FORMLESS_HEAD = "<HHI"
_SHORT_HEAD = "<HH2sH"
_LONG_HEAD = "<HH2s2xI"
_UTF_8 = "ISO_IR 192"
_CHARACTER_SETS = {
    "": "latin-1",
    "ISO_IR 6": "latin-1",
    "ISO_IR 100": "latin-1",
    _UTF_8: "utf-8",
}

# Largest even length that fits in a 16-bit length field.
MAX_SHORT_VALUE = 0xFFFE

Value = str | int | bytes | None
Element = tuple[int, str]
"""A tag and its value representation."""


def is_long_vr(form: str) -> bool:
    """Return whether the VR ``form`` allows values longer than ``MAX_SHORT_VALUE``."""
    return form.encode() in _LONG_FORMS


def _apply_rowwise(
    func: Callable, *args: Value | pa.Array, gives: pa.DataType = pa.binary()
) -> Value | pa.Array:
    """Apply ``func`` to the arguments, row by row if any are Arrow arrays. Intended for low-cardinality arrays."""
    columns = [
        arg.dictionary_encode("encode") for arg in args if isinstance(arg, pa.Array)
    ]
    if not columns:
        return func(*args)
    dictionaries = (column.dictionary.to_pylist() for column in columns)
    distinct_values = [
        next(dictionaries) if isinstance(arg, pa.Array) else [arg] for arg in args
    ]
    indices = np.ravel_multi_index(
        [column.indices for column in columns],
        [len(column.dictionary) for column in columns],
    )
    return pa.array(
        [func(*combination) for combination in product(*distinct_values)], gives
    ).take(indices)


def _concat_bytes(*parts: bytes | pa.Array) -> bytes | pa.Array:
    """Concatenate the parts, row by row if any are Arrow arrays. Nulls are skipped."""
    if all(isinstance(part, bytes) for part in parts):
        return b"".join(parts)
    return compute.binary_join_element_wise(*parts, b"", null_handling="replace")


def _head(tag: int, form: str, length: int, implicit: bool) -> bytes | None:
    """Encode an element header using the padded value length, or return None if that overflows a 16-bit field."""
    length += length % 2
    if implicit:
        return struct.pack(_FORMLESS_HEAD, tag >> 16, tag & 0xFFFF, length)
    if (vr_bytes := form.encode()) in _LONG_FORMS:
        return struct.pack(_LONG_HEAD, tag >> 16, tag & 0xFFFF, vr_bytes, length)
    return (
        struct.pack(_SHORT_HEAD, tag >> 16, tag & 0xFFFF, vr_bytes, length)
        if length <= MAX_SHORT_VALUE
        else None
    )


def _padding(form: str, length: int, is_text: bool) -> bytes:
    return (b" " if is_text and form != "UI" else b"\0") * (length % 2)


def _encode_element(tag: int, form: str, value: Value, implicit: bool = False) -> bytes:
    """Encode one element, padded to an even length. Return ``b""`` if the value is null or overflows a 16-bit field."""
    if value is None or (form == "US" and not 0 <= value <= 0xFFFF):
        return b""
    data = (
        value.to_bytes(2, "little")
        if form == "US"
        else value.encode() if isinstance(value, str) else value
    )
    header = _head(tag, form, len(data), implicit)
    return (
        header + data + _padding(form, len(data), isinstance(value, str))
        if header
        else b""
    )


def _encode_element_column(
    tag: int, form: str | pa.Array, values: Value | pa.Array, implicit: bool | pa.Array
) -> bytes | pa.Array:
    """Vectorized ``_encode_element``. Text and pixel data stay in Arrow, since only their lengths are needed."""
    if not isinstance(values, pa.Array) or form == "US":
        return _apply_rowwise(_encode_element, tag, form, values, implicit)
    data = values.cast(pa.binary())
    is_text = values.type in (pa.string(), pa.large_string())
    lengths = compute.binary_length(data).fill_null(0)
    headers = _apply_rowwise(_head, tag, form, lengths, implicit)
    padding = _apply_rowwise(_padding, form, lengths, is_text)
    return compute.binary_join_element_wise(headers, data, padding, b"")


def encode_file_header(values: Mapping[str, Value | pa.Array]) -> bytes | pa.Array:
    """Encode the preamble and file metadata that precede the data set. See ``encode``."""
    encoded_elements = (
        _encode_element_column(tag, vr, values.get(name), False)
        for name, (tag, vr) in META_ELEMENTS.items()
    )
    meta = _concat_bytes(
        _encode_element(_META_VERSION, "OB", b"\0\1"), *encoded_elements
    )
    length = len(meta) if isinstance(meta, bytes) else compute.binary_length(meta)
    return _concat_bytes(
        _PREFIX,
        _apply_rowwise(
            lambda size: _encode_element(_META_LENGTH, "UL", struct.pack("<I", size)),
            length,
        ),
        meta,
    )


def encode(
    values: Mapping[str, Value | pa.Array],
    elements: Mapping[str, Element] = DATA_ELEMENTS,
) -> bytes | pa.Array:
    """The file with these values of the metadata and ``elements``, in its ``transfer_syntax_uid`` and in UTF-8.

    Values that are Arrow columns give a column of files, which is far faster than encoding them one by one.
    """
    implicit = _apply_rowwise(
        lambda uid: uid == IMPLICIT_VR_LITTLE_ENDIAN,
        values["transfer_syntax_uid"],
        gives=pa.bool_(),
    )
    pixel_vr = _apply_rowwise(
        lambda bits: "OW" if (bits or 0) > 8 else "OB",
        values.get("bits_allocated"),
        gives=pa.utf8(),
    )
    encoded_by_tag = {
        _CHARACTER_SET: _encode_element_column(_CHARACTER_SET, "CS", _UTF_8, implicit)
    }
    for name, (tag, vr) in elements.items():
        encoded_by_tag[tag] = _encode_element_column(
            tag, pixel_vr if vr == "OB" else vr, values.get(name), implicit
        )
    return _concat_bytes(
        encode_file_header(values), *map(encoded_by_tag.get, sorted(encoded_by_tag))
    )


def _text(data: bytes, encoding: str = "latin-1") -> str:
    return data.rstrip(b" \0").decode(encoding, errors="replace")


def _decode_element_header(
    content: bytes, offset: int, formless: bool
) -> tuple[int, int, int]:
    """Return the tag, value length and value offset of the element at ``offset``. ``formless`` selects implicit VR."""
    group, element_number, vr, length = struct.unpack_from(_SHORT_HEAD, content, offset)
    if formless or group == _ITEM_GROUP:
        return (
            group << 16 | element_number,
            struct.unpack_from(_FORMLESS_HEAD, content, offset)[2],
            offset + 8,
        )
    if vr in _LONG_FORMS:
        return (
            group << 16 | element_number,
            struct.unpack_from(_LONG_HEAD, content, offset)[3],
            offset + 12,
        )
    return group << 16 | element_number, length, offset + 8


def decode_file_header(content: bytes) -> tuple[dict[str, str], int]:
    """Return the file metadata and the offset of the data set, without parsing the data set.

    Raises ``ValueError`` if the header is invalid or truncated.
    """
    if content[128:132] != b"DICM":
        raise ValueError("not a DICOM file")
    offset, end, raw_values = len(_PREFIX), None, {}
    try:
        while offset != end and content[offset : offset + 2] == _META_MARK:
            tag, length, start = _decode_element_header(content, offset, formless=False)
            raw_values[tag], offset = content[start : start + length], start + length
            end = (
                offset + int.from_bytes(raw_values[tag], "little")
                if tag == _META_LENGTH
                else end
            )
    except struct.error as error:
        raise ValueError("cut off") from error
    if offset > len(content):
        raise ValueError("cut off")
    return {
        name: _text(raw_values[tag], "utf-8")
        for name, (tag, _) in META_ELEMENTS.items()
        if tag in raw_values
    }, offset


def _read_top_level_elements(
    content: bytes, offset: int, implicit: bool, wanted: Container[int]
) -> dict[int, bytes]:
    """Return the raw bytes of the ``wanted`` elements keyed by tag, skipping elements nested in sequences."""
    raw_values = {}
    depth = 0
    end = len(content)
    unpack_short_header = struct.Struct(_SHORT_HEAD).unpack_from
    while offset < end:
        group, element_number, vr, length = unpack_short_header(content, offset)
        if implicit or group == _ITEM_GROUP or vr in _LONG_FORMS:
            tag, length, offset = _decode_element_header(content, offset, implicit)
            if length == _UNDEFINED_LENGTH or tag == _ITEM_END or tag == _SEQUENCE_END:
                depth += 1 if length == _UNDEFINED_LENGTH else -1
                continue
        else:
            tag = group << 16 | element_number
            offset = offset + 8
        if tag in wanted and depth == 0:
            raw_values[tag] = content[offset : offset + length]
        offset += length
    if offset > end or depth:
        raise ValueError("cut off")
    return raw_values


def decode(
    content: bytes, elements: Mapping[str, Element] = DATA_ELEMENTS
) -> dict[str, Value]:
    """Decode the metadata and ``elements`` present in a file. Raises ``ValueError`` if the file cannot be parsed."""
    meta, start = decode_file_header(content)
    if start == len(content):
        raise ValueError("no data set")
    if (syntax := meta.get("transfer_syntax_uid")) not in (
        IMPLICIT_VR_LITTLE_ENDIAN,
        EXPLICIT_VR_LITTLE_ENDIAN,
    ):
        raise ValueError(f"unsupported transfer syntax {syntax}")
    requested_tags = {_CHARACTER_SET, *(tag for tag, _ in elements.values())}
    try:
        raw_values = _read_top_level_elements(
            content, start, syntax == IMPLICIT_VR_LITTLE_ENDIAN, requested_tags
        )
    except struct.error as error:
        raise ValueError("cut off") from error
    if (
        character_set := _text(raw_values.get(_CHARACTER_SET, b""))
    ) not in _CHARACTER_SETS:
        raise ValueError(f"unsupported character set {character_set}")

    def decode_value(data: bytes, form: str) -> Value:
        if form == "US":
            return int.from_bytes(data[:2], "little") if data else None
        return data if form == "OB" else _text(data, _CHARACTER_SETS[character_set])

    return meta | {
        name: decode_value(raw_values[tag], vr)
        for name, (tag, vr) in elements.items()
        if tag in raw_values
    }
