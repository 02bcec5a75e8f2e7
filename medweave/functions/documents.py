"""Expressions for the URLs, file names and device IDs of submission summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medweave.functions.text import (
    base_name,
    drop_last_chars,
    empty_to_null,
    is_full_match,
)

# Base URL of the regulator's published summaries. Those received in 2001 or earlier share one folder.
PUBLIC_SITE = "https://www.accessdata.fda.gov/cdrh_docs"
LAST_YEAR_IN_SHARED_FOLDER = 2001

# A device ID is a submission type followed by at least five digits.
DEVICE_ID_PATTERN = "(?:K|DEN|P|PMA)[0-9]{5,}"

DOCUMENT_FOLDER = "raw"
PDF_CONTENT_TYPE = "application/pdf"
PDF_START, PDF_END = b"%PDF-", b"%%EOF"


def build_document_url(
    knumber: Column, received_date: Column, site: str = PUBLIC_SITE
) -> Column:
    """Build the URL of a submission's summary, whose folder depends on the year it was received.

    The year is the last slash-separated field of ``received_date``. Returns null if the year or
    ``knumber`` is missing.
    """
    last_field = base_name(received_date)
    year = F.when(is_full_match(last_field, "[0-9]{1,4}"), last_field.try_cast("int"))
    folder_suffix = F.when(year <= LAST_YEAR_IN_SHARED_FOLDER, "").otherwise(
        (year % 100).cast("string")
    )
    return F.concat(
        F.lit(f"{site}/pdf"), folder_suffix, F.lit("/"), knumber, F.lit(".pdf")
    )


def text_name(path: Column) -> Column:
    """Return a document's text file name: its base name with the last three characters replaced by ``txt``."""
    return F.concat(drop_last_chars(base_name(path), 3), F.lit("txt"))


def derive_document_names(url: Column) -> Column:
    """Return ``struct(document_name, text_name)``, the file names of a downloaded document and its text."""
    return F.struct(
        base_name(url).alias("document_name"), text_name(url).alias("text_name")
    )


def url_to_object_name(url: Column) -> Column:
    """Return the object name in the document store for the file downloaded from ``url``."""
    return F.concat(F.lit(f"{DOCUMENT_FOLDER}/"), base_name(url))


def is_in_document_folder(object_name: Column) -> Column:
    """Check whether an object is directly under the store's document folder, regardless of extension."""
    return is_full_match(object_name, f"{DOCUMENT_FOLDER}/[^/]+")


def extract_device_id(object_name: Column) -> Column:
    """Extract the device ID from an object named exactly ``raw/<id>.pdf``. Returns null for other names."""
    return empty_to_null(
        F.regexp_extract(object_name, rf"\A{DOCUMENT_FOLDER}/([^/]+)\.pdf\z", 1)
    )


def device_ids(text: Column, pattern: str = DEVICE_ID_PATTERN) -> Column:
    """Extract all device IDs from ``text`` in order of appearance.

    The pattern omits word boundaries because text conversion often merges an ID with adjacent words.
    """
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def is_text_file(path: Column) -> Column:
    """Check whether a path refers to a summary text file."""
    return path.endswith(".txt")


def device_id_from_path(path: Column) -> Column:
    """Extract the possibly empty alphanumeric ID before ``.pdf.txt`` or ``.txt``. Returns null for other paths."""
    return F.when(
        is_text_file(path),
        F.regexp_extract(path, r"([A-Za-z0-9]*+)(?:\.pdf)?\.txt\z", 1),
    )
