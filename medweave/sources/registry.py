"""Read registry releases: ZIP archives containing one pipe-delimited Latin-1 file with a header line.

Python only decompresses the archives into blocks of complete lines. The blocks are shuffled, so that a very
large release is parsed by many tasks, and are split into fields by Spark expressions. Spark's CSV reader is
not used because it cannot distinguish a line with too many fields from one with too few.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.text import empty_to_null
from medweave.operators.skew import repartition_by_load
from medweave.sources.listing import scan_files
from medweave.sources.paths import require_path
from medweave.sources.tables import REGISTRY_COLUMNS
from medweave.sources.web import (
    DEFAULT_PARALLELISM,
    Fetcher,
    fetch_documents,
    http_get,
    is_url,
)

BYTES_PER_BLOCK = 2**20

_BLOCK_FIELDS = [
    ("header", pa.string()),
    ("first_line_no", pa.int64()),
    ("block", pa.string()),
]
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_INSIDE_QUOTES = '[^"]*+(?:""[^"]*+)*+'
_SEPARATOR_AND_FIELD = rf'\|((?:"{_INSIDE_QUOTES}"?)?[^|]*+)'
_QUOTED_START = rf'\A"({_INSIDE_QUOTES})"?'


def _open_release(body: bytes) -> io.BufferedReader | None:
    """Open the archive's only file. Return None if the archive is corrupt or does not contain exactly one file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
        (member,) = (entry for entry in archive.infolist() if not entry.is_dir())
        return (
            io.BufferedReader(archive.open(member))
            if archive.testzip() is None
            else None
        )
    except _ARCHIVE_ERRORS:
        return None


def _blocks(body: bytes, block_bytes: int) -> Iterator[dict]:
    """Yield blocks of complete lines after the header, or a single empty row if the archive is unreadable."""
    reader = _open_release(body)
    if reader is None:
        yield {}
        return
    header = reader.readline().decode("latin-1").rstrip("\r\n")
    line_no = 2
    while block := reader.read(block_bytes) + reader.readline():
        yield {
            "header": header,
            "first_line_no": line_no,
            "block": block.decode("latin-1"),
        }
        line_no += block.count(b"\n")


def _unzip(archives: DataFrame, block_bytes: int) -> DataFrame:
    def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["body"])
            schema = pa.schema([*passthrough.schema, *_BLOCK_FIELDS])
            for row, body in zip(passthrough.to_pylist(), batch["body"]):
                for block in _blocks(body.as_py(), block_bytes):
                    yield pa.RecordBatch.from_pylist([row | block], schema)

    passthrough_ddl = archives.drop("body").schema.toDDL()
    return archives.mapInArrow(
        unzip_batches,
        f"{passthrough_ddl}, header string, first_line_no bigint, block string",
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_START, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_replace(field, _QUOTED_START, "")),
    ).otherwise(field)


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("|"), line), F.lit(_SEPARATOR_AND_FIELD), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, r"\|")
    )


def parse_releases(
    archives: DataFrame,
    columns: Sequence[str] = REGISTRY_COLUMNS,
    block_bytes: int = BYTES_PER_BLOCK,
) -> DataFrame:
    """Parse the archives in ``body`` into one row per non-empty data line, plus one per unreadable archive.

    Each row has the archive's other columns, ``line_no`` (the header is line 1), ``columns`` as strings, matched
    by upper-case name against that archive's header, and ``fault``. Empty and missing fields are null.
    ``fault`` is null for a valid record; otherwise it gives the reason, and ``line`` holds the offending text.
    """
    passthrough_columns = archives.drop("body").columns
    header_names = F.lit([name.upper() for name in columns])
    field_indexes = F.transform(
        header_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    # Split the fields before exploding the lines, so that downstream filters do not re-evaluate the split.
    split_lines = F.transform(
        F.split("block", "\r?\n"),
        lambda line: F.struct(line.alias("line"), _split_fields(line).alias("fields")),
    )
    lines = (
        repartition_by_load(
            _unzip(archives, block_bytes), *passthrough_columns, "first_line_no"
        )
        .withColumn("header", _split_fields(F.col("header")))
        .withColumns({"places": field_indexes, "header_size": F.size("header")})
        .select("*", F.posexplode_outer(split_lines).alias("offset", "split"))
        .select("*", "split.*")
        .filter("line IS DISTINCT FROM ''")
    )
    has_extra_fields = F.size("fields") > F.col("header_size")
    return lines.select(
        *passthrough_columns,
        (F.col("first_line_no") + F.col("offset")).alias("line_no"),
        *(
            empty_to_null(F.get("fields", F.col("places")[i])).alias(name)
            for i, name in enumerate(columns)
        ),
        F.when(F.isnull("line"), "unreadable_archive")
        .when(has_extra_fields, "too_many_fields")
        .alias("fault"),
        F.when(has_extra_fields, F.col("line")).alias("line"),
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the rows from ``parse_releases`` whose ``fault`` is null."""
    return parsed.filter(F.isnull("fault")).drop("fault", "line")


def fetch_archives(
    urls: DataFrame, fetcher: Fetcher = http_get, parallelism: int = DEFAULT_PARALLELISM
) -> DataFrame:
    """Fetch each distinct release ``url`` once and return ``(url, body, failure)``. ``body`` is null on failure."""
    status_message = F.format_string("status %s", "status_code")
    failure = F.coalesce(
        "fetch_error", F.when(~F.col("status_code").eqNullSafe(200), status_message)
    )
    body = F.when(failure.isNull(), F.coalesce("body", F.lit(b"")))
    responses = fetch_documents(urls, fetcher, parallelism)
    return responses.select("url", body.alias("body"), failure.alias("failure"))


def scan_archives(
    spark: SparkSession, source: str, fetcher: Fetcher = http_get
) -> DataFrame:
    """Return ``(file_name, body)`` for every file under a folder, or for the single release at a URL.

    A missing folder or a failed fetch raises an error, since it would otherwise be treated as empty input.
    """
    if not is_url(source):
        require_path(spark, source)
        files = scan_files(spark, source, F.lit(True))
        return files.select(
            F.col("file_path").alias("file_name"),
            F.coalesce("body", F.lit(b"")).alias("body"),
        )
    fetched = fetch_archives(
        spark.range(1).select(F.lit(source).alias("url")), fetcher, parallelism=1
    )
    if failure := fetched.select("failure").first().failure:
        raise ConnectionError(f"{source}: {failure}")
    return fetched.select(F.col("url").alias("file_name"), "body")


def scan_registry(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = REGISTRY_COLUMNS,
    fetcher: Fetcher = http_get,
) -> DataFrame:
    """Read records as strings from a folder or URL, skipping unreadable archives and lines with too many fields."""
    return filter_valid_records(
        parse_releases(scan_archives(spark, source, fetcher), columns)
    )
