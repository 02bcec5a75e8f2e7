"""Extract text from documents, using the text layer where there is one and the much slower OCR otherwise."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.functions.documents import (
    device_id_from_path,
    is_text_file,
    extract_device_id,
    text_name,
)
from medweave.operators.skew import deduplicate_by_max
from medweave.sources.pdf_tools import INSTALLED_TOOLS, PdfTools, ToolMissingError

_PROBE_TYPE = pa.struct({"probe_code": pa.int32(), "font_count": pa.int32()})
_RESULT_TYPE = pa.struct({"ok": pa.bool_(), "text": pa.string(), "error": pa.string()})


def _probe_fonts(count_fonts: Callable[[bytes], int], body: bytes | None) -> dict:
    try:
        return {"probe_code": 0, "font_count": count_fonts(body or b"")}
    except ToolMissingError:
        raise
    except Exception as error:
        return {"probe_code": getattr(error, "returncode", 1)}


def _convert_document(extractor: Callable[[bytes], str], body: bytes | None) -> dict:
    if body is None:
        return {"ok": False, "error": "there is no document to convert"}
    try:
        return {"ok": True, "text": extractor(body)}
    except ToolMissingError:
        raise
    except Exception as error:
        return {"ok": False, "error": repr(error)}


def probe_documents(
    documents: DataFrame, tools: PdfTools = INSTALLED_TOOLS
) -> DataFrame:
    """Run the font probe on ``body`` and add its exit code, ``probe_code``, and the ``font_count``."""

    @F.arrow_udf("probe_code int, font_count int")
    def probe(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_probe_fonts(tools.count_fonts, body.as_py()) for body in bodies],
            _PROBE_TYPE,
        )

    probed = documents.withColumn("probe", probe.asNondeterministic()("body"))
    return probed.select(*documents.columns, "probe.*")


def route_extraction(probed: DataFrame) -> DataFrame:
    """Add ``route``: ``text`` if the probe succeeded and found a font, otherwise ``ocr``."""
    has_text_layer = (F.col("probe_code") == 0) & (F.col("font_count") > 0)
    return probed.withColumn("route", F.when(has_text_layer, "text").otherwise("ocr"))


def extract_text(documents: DataFrame, tools: PdfTools = INSTALLED_TOOLS) -> DataFrame:
    """Replace each document's ``body`` with ``text_name``, ``route``, ``ok``, ``text`` and ``error``.

    Documents are probed unless they already have ``probe_code`` and ``font_count``. A tool failure is recorded
    for that document only, with no fallback to the other route. Every action on the result reruns the tools,
    so persist it first.
    """
    extractors = {"text": tools.read_text, "ocr": tools.recognize_text}

    @F.arrow_udf("ok boolean, text string, error string")
    def convert(routes: pa.Array, bodies: pa.Array) -> pa.Array:
        results = [
            _convert_document(extractors[route.as_py()], body.as_py())
            for route, body in zip(routes, bodies)
        ]
        return pa.array(results, _RESULT_TYPE)

    probed = (
        documents
        if "probe_code" in documents.columns
        else probe_documents(documents, tools)
    )
    # Marking the UDF non-deterministic stops the optimizer from re-evaluating it for each struct field.
    converted = route_extraction(probed).withColumn(
        "result", convert.asNondeterministic()("route", "body")
    )
    return converted.select(
        *probed.drop("body", "probe_code", "font_count").columns,
        text_name(F.col("object_name")).alias("text_name"),
        "route",
        "result.*",
    )


def find_backlog(objects: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the devices whose latest text is missing, blank, older than the document, or has no document."""
    documents = objects.select(
        extract_device_id(F.col("object_name")).alias("device"),
        "object_name",
        "updated_at",
    ).filter(F.col("device").isNotNull())
    text_metadata = texts.filter(is_text_file(F.col("file_path"))).select(
        device_id_from_path(F.col("file_path")).alias("device"),
        F.col("file_path").alias("text_path"),
        "written_at",
        F.coalesce(~F.col("body").rlike(r"[^ \t\n\r\f]"), F.lit(True)).alias("blank"),
    )
    reason = (
        F.when(F.isnull("object_name"), "orphan_text")
        .when(F.isnull("text_path"), "no_text")
        .when(F.col("blank"), "blank_text")
        .when(F.col("updated_at") > F.col("written_at"), "stale_text")
    )
    return (
        documents.join(
            deduplicate_by_max(text_metadata, "device", "written_at", "text_path"),
            "device",
            "full",
        )
        .select("device", reason.alias("reason"), "object_name", "text_path")
        .filter(F.col("reason").isNotNull())
    )
