"""Wrappers for external PDF text extraction tools. Each takes a document's bytes and raises on failure."""

import os
import shutil
import subprocess
from collections.abc import Callable
from itertools import dropwhile
from typing import NamedTuple

from medweave.functions.documents import PDF_END, PDF_START

TIMEOUT_SECONDS = 900


class ToolMissingError(RuntimeError):
    """A required program is not installed. This is an environment error, not a bad document, so it fails the job."""


class PdfTools(NamedTuple):
    """Functions for counting fonts, extracting the text layer and running OCR."""

    count_fonts: Callable[[bytes], int]
    read_text: Callable[[bytes], str]
    recognize_text: Callable[[bytes], str]


def _run_tool(body: bytes, *command: str) -> str:
    """Run a command with the document on stdin and return its decoded stdout."""
    if not shutil.which(command[0]):
        raise ToolMissingError(f"{command[0]} is not on the executor's path")
    result = subprocess.run(
        command, input=body, capture_output=True, check=True, timeout=TIMEOUT_SECONDS
    )
    return result.stdout.decode(errors="replace")


def _pdffonts(body: bytes) -> int:
    output_lines = _run_tool(body, "pdffonts", "-").splitlines()
    _, *fonts = dropwhile(lambda line: not line.startswith("---"), output_lines)
    return len(fonts)


def _pdftotext(body: bytes) -> str:
    return _run_tool(body, "pdftotext", "-", "-")


def _ocrmypdf(body: bytes) -> str:
    return _run_tool(body, "ocrmypdf", "--sidecar", "-", "-", os.devnull)


def _plain_lines(body: bytes) -> list[str]:
    if not (body.startswith(PDF_START) and PDF_END in body):
        raise ValueError("not a complete PDF")
    return body.decode("latin-1").split("\n")


def _count_font_markers(body: bytes) -> int:
    return body.count(b"/Font")


def _extract_plain_text(body: bytes) -> str:
    text_lines = (
        line
        for line in _plain_lines(body)
        if line.startswith("(") and line.endswith(") Tj")
    )
    return "\n".join(line.removeprefix("(").removesuffix(") Tj") for line in text_lines)


def _extract_ocr_comments(body: bytes) -> str:
    return "\n".join(
        line.removeprefix("%OCR ")
        for line in _plain_lines(body)
        if line.startswith("%OCR ")
    )


INSTALLED_TOOLS = PdfTools(_pdffonts, _pdftotext, _ocrmypdf)
"""Poppler and OCRmyPDF, which must be on every executor's path."""

PLAIN_TOOLS = PdfTools(_count_font_markers, _extract_plain_text, _extract_ocr_comments)
"""Stand-ins that need nothing installed. They read uncompressed PDFs whose text is in ``(...) Tj`` lines
and whose scanned pages carry their words in ``%OCR`` comments."""
