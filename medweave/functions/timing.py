"""Expressions for transfer timings and chunk (PDU) size labels.

Request times are rounded to hundredths of a second before aggregation. They are represented as whole
hundredths, which sum exactly in a double, so the mean does not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medweave.functions.text import drop_last_chars, is_full_match

# Size labels use decimal units.
KILOBYTE, MEGABYTE = 1_000, 1_000_000

TIMESTAMP_PATTERN = "[0-9]+(?:[.][0-9]+)?"

# Enough optional decimal places to format the smallest double without scientific notation.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def size_label_bytes(label: Column) -> Column:
    """Convert a label such as ``16KB`` or ``20MB`` to bytes. Returns null for other labels and on overflow."""
    unit = F.when(label.endswith("KB"), KILOBYTE).otherwise(MEGABYTE)
    size = F.try_multiply(drop_last_chars(label, 2).try_cast("long"), unit)
    return F.when(is_full_match(label, "[0-9]+[KM]B"), size)


def to_hundredths(seconds: Column) -> Column:
    """Convert seconds to whole hundredths, rounding half to even."""
    return F.rint(seconds * 100)


def from_hundredths(hundredths: Column) -> Column:
    """Round hundredths half to even and convert to seconds. Adding zero normalises -0.0 to 0.0."""
    return F.rint(hundredths) / 100 + 0.0


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Returns false for null, NaN and infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation. The string round-trips to exactly the same value."""
    default_text = number.cast("string")
    fixed_point_text = F.call_function(
        "format_number", number, F.lit(_PLAIN_DECIMAL_FORMAT)
    )
    return F.when(default_text.contains("E"), fixed_point_text).otherwise(default_text)


def power_of_two_floor(number: Column) -> Column:
    """Round a positive integer down to a power of two, without floating-point error."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(number)) - 1
    )


def _format_seconds(seconds: Column) -> Column:
    digits = F.regexp_replace(F.format_string("%.2f", seconds), r"0\z", "")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), "0")


def format_latency_line(
    label: Column, mean_seconds: Column, min_seconds: Column, max_seconds: Column
) -> Column:
    """A line such as ``1MB    : mean=6.65s min=03.4s max=7.92s``."""
    formatted_stats = map(_format_seconds, (mean_seconds, min_seconds, max_seconds))
    return F.format_string(
        "%s : mean=%ss min=%ss max=%ss", _pad_label(label), *formatted_stats
    )


def _pad_label(label: Column) -> Column:
    return F.rpad(label, F.greatest(F.length(label), F.lit(6)), " ")
