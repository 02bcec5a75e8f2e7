"""String, path and hash expressions shared across the package."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\v\f"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_ascii(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def drop_last_chars(text: Column, count: int) -> Column:
    """Remove the last ``count`` characters, returning an empty string if ``text`` is too short."""
    return F.left(text, F.length(text) - count)


def split_lines(text: Column) -> Column:
    """Split ``text`` on line feeds, ignoring a single trailing one. Empty or null input returns null."""
    return F.split(
        F.when(text.endswith("\n"), drop_last_chars(text, 1)).otherwise(
            empty_to_null(text)
        ),
        "\n",
    )


def base_name(path: Column) -> Column:
    """Return the part of a path or URL after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the part of a path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def join_path(folder: Column, name: Column) -> Column:
    """Join ``name`` to a possibly empty folder path, as returned by ``parent_folder``."""
    return F.concat_ws("/", empty_to_null(folder), name)


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest. Hash first to avoid shuffling pixel data or document bodies."""
    return F.sha2(content, 256)


def byte_count(content: Column) -> Column:
    """Return the length of binary content in bytes, or 0 for null."""
    return F.coalesce(F.length(content), F.lit(0)).cast("long")


def row_fingerprint(*columns: Column | str) -> Column:
    """Hash the columns so that two rows have the same digest only when all values are null-safe equal."""
    return sha256(F.to_json(F.struct(*columns)))
