"""Expressions that build and read JSON as raw text, so values are preserved verbatim."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_to_text(json: Column) -> Column:
    """Decode a JSON string. JSON null becomes null, and any other value is returned verbatim."""
    decoded = F.from_json(F.concat(F.lit("["), json, F.lit("]")), "array<string>")[0]
    return F.when(json.startswith('"'), decoded).when(json != "null", json)


def to_json_members(values: Column) -> Column:
    """Convert a map of names to JSON values into an array of ``"name":value`` strings, sorted by name."""
    entries = F.sort_array(F.map_entries(values))
    return F.transform(
        entries,
        lambda entry: F.concat(
            to_json_string(entry["key"]), F.lit(":"), entry["value"]
        ),
    )


def to_json_object(values: Column, **leading_fields: Column) -> Column:
    """Build a JSON object from the JSON values in ``leading_fields``, followed by the nullable ``values`` map."""
    leading_members = (
        F.concat(F.lit(f'"{name}":'), value) for name, value in leading_fields.items()
    )
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", *leading_members, to_json_members(values)),
        F.lit("}"),
    )
