"""Generate small tables from pools of edge-case values, with frequent nulls, duplicates, ties and hot keys.

All data is synthetic, including the patient records and the deliberately corrupted files.
"""

import io
import json
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medweave.sources.tables import REGISTRY_COLUMNS, SCHEMAS

HEADER = "|".join(REGISTRY_COLUMNS).upper()

_IDS = [f"K{100000 + number}" for number in range(0, 120, 3)]
_EDGE_CASE_IDS = [
    None,
    "",
    "k100003",
    "K100003 ",
    "K100004",
    "K1234",
    "DEN200001",
    "K100001\n",
    "K１",
    "K\U0001d7d9",
]
_DATES = [
    "1/2/2021",
    "01/01/2021",
    "12/31/2001",
    "2/29/2024",
    "03/05/2002",
    "7/4/2010",
    "6/6/2022",
    "9/9/1996",
]
_INVALID_DATES = [
    None,
    "",
    "2/30/2022",
    "2022-03-04",
    "3/4/22",
    "13/1/2022",
    "3/4/2022\n",
    " 3/4/2022",
    "1/1/0000",
]
_LABELS = [
    "16KB",
    "16KB",
    "1MB",
    "1000KB",
    "16kb",
    "1GB",
    "0KB",
    "99999999999999MB",
    "",
    None,
]
_UIDS = (
    [f"2.999.{number}" for number in range(12)]
    + ["2.999.0"] * 6
    + [None, "", "2.999.01", "7", "1." * 32 + "1"]
)
# The hour skipped by the DST transition in the test session's time zone.
_DST_GAP_HOUR = datetime(2025, 3, 9, 2)


def make_release_zip(text: str) -> bytes:
    """Build a registry release ZIP archive containing the given text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("registry.txt", text.encode("latin-1"))
    return buffer.getvalue()


def make_pdf(*lines: str, scanned: bool = False) -> bytes:
    """Build a minimal PDF containing the given lines, either in a text layer or as a simulated scan."""
    content = (
        [f"%OCR {line}" for line in lines]
        if scanned
        else ["/Font", *(f"({line}) Tj" for line in lines)]
    )
    return "\n".join(["%PDF-1.4", *content, "%%EOF", ""]).encode("latin-1")


class _TableGenerator(random.Random):
    """Random test data generator. Each public method generates rows for the table of the same name."""

    def _pick(self, *values):
        return self.choice(values)

    def _id(self) -> str | None:
        return self.choice(_EDGE_CASE_IDS if self.random() < 0.15 else _IDS)

    def _date(self) -> str | None:
        random_date = (
            f"{self.randint(1, 12)}/{self.randint(1, 28)}/{self.randint(2012, 2024)}"
        )
        return (
            self.choice(_INVALID_DATES)
            if self.random() < 0.2
            else self._pick(random_date, self.choice(_DATES))
        )

    def _moment(self) -> datetime:
        offset = timedelta(
            minutes=2 * self.randint(-20, 40), microseconds=self._pick(0, 0, 0, 1)
        )
        return _DST_GAP_HOUR + offset + timedelta(days=self._pick(0, 0, 0, 6, 7))

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def _prose(self) -> str:
        words = [
            "ZIP90210",
            "PMA123456",
            "K1234",
            "é",
            "\U0001f600",
            "of",
            "\r\n",
            "\f",
            "K١٢345",
        ]
        templates = ["{}", "{}", "x{}", "{}a", "{0}{0}"]
        cited_ids = [
            self.choice(templates).format(self.choice(_IDS))
            for _ in range(self.randint(0, 3))
        ]
        malformed_ids = [
            self._pick("k", "K ", "K-\n", "k - ") + self.choice(_IDS)[1:]
            for _ in range(self.randint(0, 2))
        ]
        parts = cited_ids + malformed_ids + self.choices(words, k=self.randint(0, 12))
        return " ".join(self.sample(parts, len(parts)))

    def _document(self) -> bytes | None:
        lines = [f"café {self.choice(_IDS)} (a)", "", self.choice(_IDS)][
            : self.randint(0, 3)
        ]
        valid_pdf = make_pdf(*lines, scanned=self.random() < 0.3)
        return self._pick(
            valid_pdf,
            valid_pdf,
            valid_pdf,
            valid_pdf,
            valid_pdf[:-7],
            b"<html>%%EOF",
            b"",
            None,
        )

    def _submission(self) -> dict:
        return {
            "knumber": self._id(),
            "applicant": self._pick(
                "Acme  Inc", " acme inc", "Bölt", "BÖLT", "Cedar", "  ", None
            ),
            "country_code": self._pick("US", "NA", None),
            "datereceived": self._date(),
            "decisiondate": self._date(),
            "decision": self._pick(
                "EQUIVALENT", "EQUIVALENT", "EQUIVALENT", "WITHDRAWN", "withdrawn", None
            ),
            "panel": self._pick("CV", "CV", "RA", "", None),
            "productcode": self._pick("AAA", "AAA", "BBB", "", None),
            "devicename": self._pick("Stent", "Stent Kit", "Lens", None),
        }

    def submissions(self) -> list[dict]:
        return self._with_copies([self._submission() for _ in range(90)])

    def registry_files(self) -> list[dict]:
        def make_line() -> str:
            fields = [
                (value or "").replace("\n", "") for value in self._submission().values()
            ]
            fields[0] = fields[0] if fields[0].isascii() else "NA"
            fields[-1] = self._pick(
                fields[-1],
                '"6"" tip | µ"',
                '6" tip',
                '"open|end',
                '"a"b',
                '""',
                "a\x85b",
            )
            return self._pick(
                "|".join(fields),
                "|".join(fields),
                "|".join(fields[:5]),
                "|".join([*fields, ""]),
                "",
            )

        def make_release() -> bytes:
            line_end = self._pick("\n", "\r\n")
            return make_release_zip(
                line_end.join([HEADER, *(make_line() for _ in range(25))])
                + self._pick("", line_end)
            )

        reordered = make_release_zip(
            "DECISIONDATE|NOTE|KNUMBER\n5/5/2023|x|K100006\n5/5/2023|x|K100009|y"
        )
        bodies = [
            *(make_release() for _ in range(5)),
            reordered,
            make_release_zip(HEADER),
            make_release_zip(""),
            make_release()[:-30],
            b"",
        ]
        return [
            {
                "file_name": f"{self._pick('', '_')}r {n}.zip",
                "published_at": datetime(2025, 1, 1 + n % 3),
                "body": body,
            }
            for n, body in enumerate(bodies)
        ]

    def stored_objects(self) -> list[dict]:
        names = [
            f"raw/{device}.pdf"
            for device in [*self.sample(_IDS[2:], 14), "K100003 ", "_K9", "a+b%20", ""]
        ]
        names += [
            "raw/K100000.PDF",
            "raw/K100000.pdf",
            "raw/K1.pdf.tmp",
            "raw/ab",
            "raw/old/K100003.pdf",
            "raw2/K.pdf",
        ]
        return [
            {
                "object_name": name,
                "updated_at": self._moment(),
                "body": self._document(),
                "probe_code": self._pick(0, 0, 0, 1, None),
                "font_count": self._pick(2, 1, 0, -1, None),
            }
            for name in names
        ]

    def http_responses(self) -> list[dict]:
        folders = ["", "2", "10", *map(str, range(12, 25))]
        urls = [
            f"https://devices.example/docs/pdf{folder}/{device}.pdf"
            for folder in folders
            for device in _IDS
        ]
        return [
            {
                "response_id": number - 5,
                "url": self.choice(urls),
                "fetched_at": self._moment(),
                "status_code": self._pick(200, 200, 200, 200, 200, 404, None),
                "content_type": self._pick(
                    *["application/pdf"] * 6,
                    "application/pdf; x",
                    "APPLICATION/PDF",
                    None,
                ),
                "body": self._document(),
                "fetch_error": self._pick(*[None] * 10, "timeout", ""),
            }
            for number in self.sample(range(900), 900)
        ]

    def summary_texts(self) -> list[dict]:
        templates = [
            "text/{}.pdf.txt",
            "text/{}.txt",
            "text/a b/old_{}.pdf.txt",
            "text/_{}.txt",
            "text/{}.PDF.TXT",
        ]
        paths = {self.choice(templates).format(self.choice(_IDS)) for _ in range(45)}
        paths |= {
            "text/K100000 (2).pdf.txt",
            "text/.txt",
            "text/é+%.pdf.pdf.txt",
            "top.txt",
            "text/x.log",
        }
        return [
            {
                "file_path": path,
                "written_at": self._moment(),
                "body": self._pick(*[self._prose()] * 7, " \f\n", "", None),
            }
            for path in sorted(paths)
        ]

    def citations(self) -> list[dict]:
        def make_sorted_pair() -> tuple[str, str]:
            return tuple(sorted(self.sample(_IDS, 2)))

        pairs = [make_sorted_pair() for _ in range(45)] + [
            (_IDS[0], self.choice(_IDS)) for _ in range(30)
        ]
        pairs += [(self.choice(_EDGE_CASE_IDS), self._id()) for _ in range(12)] + [
            (self._id(), None)
        ]
        pairs += [(device, predicate) for predicate, device in self.sample(pairs, 6)]
        pairs += [(device, device) for device in [*self.sample(_IDS, 4), "alone"]]
        timestamps = [
            datetime(2025, 11, 30, 23),
            datetime(2025, 12, 1),
            datetime(2026, 1, 1),
            datetime(2026, 4, 2),
        ]
        rows = [
            {"predicate": a, "device": b, "mined_at": self.choice(timestamps)}
            for a, b in pairs + pairs[::5]
        ]
        return self._with_copies(rows)

    def graph_files(self) -> list[dict]:
        def make_entry(*keys: str) -> dict:
            extra = self._pick(
                {},
                {},
                {"note": self._pick("a", "a b", "", 'q"é', None)},
                {"review": {"n": [1]}},
            )
            return {
                key: self.choice([*_IDS[:8], "", "\U0001f600"]) for key in keys
            } | extra

        def make_snapshot() -> str:
            elements = {
                "nodes": [make_entry("id") for _ in range(self.randint(0, 9))],
                self._pick("links", "edges"): [
                    make_entry("source", "target") for _ in range(self.randint(0, 9))
                ],
            }
            return json.dumps(
                {"directed": True, "graph": {}} | elements, indent=self._pick(None, 2)
            )

        def make_edge_list() -> str:
            templates = [
                "{},{}",
                "{},{}",
                "{},{}",
                " {},{}\r",
                "\v{} ,{}",
                "{},",
                ",",
                "{}",
                "{},{},",
                "",
            ]
            lines = [
                self.choice(templates).format(*self.choices(_IDS[:12], k=2))
                for _ in range(self.randint(1, 12))
            ]
            return "\n".join(lines) + self._pick("", "\n")

        snapshots = [make_snapshot() for _ in range(6)]
        snapshots += [
            make_snapshot()[:-9],
            make_snapshot() + "}",
            "{'nodes': []}",
            "{}",
            "[]",
            "",
        ]
        edge_lists = [make_edge_list() for _ in range(6)] + [
            "",
            "\n",
            "K100003,K100000",
        ]
        files = {
            f"graphs/{self._pick('s', '_s', 'a:')}{n}/edges.txt": body
            for n, body in enumerate(edge_lists)
        }
        files |= {
            f"graphs/s{n}/current_graph.json": body for n, body in enumerate(snapshots)
        }
        files |= {
            "edges.txt": make_edge_list(),
            "graphs/s0/old_edges.txt": "a,b",
            "graphs/s0/graph.json": make_snapshot(),
        }
        return [{"file_path": path, "body": body} for path, body in files.items()]

    def transfer_attempts(self) -> list[dict]:
        def make_attempt(attempt_id: int) -> dict:
            sent_at = self._moment()
            start = self.randint(-4, 60) / 2
            duration = self._pick(
                0, 0.5, 1, 1, 2, -1, 90, self.random(), self.random(), self.random()
            )
            in_failure_window = sent_at.minute < 14
            return {
                "attempt_id": attempt_id,
                "run_id": self._pick(1, 1, 1, 2, 3),
                "sender": self._pick("A", "A", "a", None),
                "pdu_label": self.choice(_LABELS),
                "image_bytes": self._pick(
                    1, 2**20, 2**20, 2**20 - 1, 1_000_000, 2**53 - 1, 0, -5, None
                ),
                "established": self._pick(*[True] * 14, False, None),
                "store_status": self._pick(45056, None) if in_failure_window else 0,
                "start_time": self._pick(
                    *[start] * 20, None, float("nan"), float("-inf")
                ),
                "end_time": self._pick(*[start + duration] * 20, None, float("inf")),
                "sent_at": sent_at,
                "sop_instance_uid": self._pick(
                    self.choice(_UIDS), f"2.999.9.{attempt_id % 40}"
                ),
            }

        return self._with_copies(
            [make_attempt(attempt_id) for attempt_id in range(-3, 600)]
        )

    def log_lines(self) -> list[dict]:
        def make_timing_line() -> str:
            duration = self._pick(
                0.125,
                1.005,
                2.675,
                8.345,
                -0.003,
                -3.4,
                120,
                round(self.uniform(0, 20), 6),
            )
            malformed_lines = [
                "",
                "1.0",
                "1.0  2.0",
                "1.0 nan",
                "1. 2",
                "1e3 2e3",
                "1 2 ",
                "1 2\r",
                "-1 2",
                "1 2 3",
            ]
            return (
                self.choice(malformed_lines)
                if self.random() < 0.2
                else f"{16} {16 + duration}"
            )

        files = {
            "sweeps/a/notes.txt": ["1 2"],
            "sweeps/a/1MB.txt.bak": ["1 2"],
            "sweeps/a/9MB.txt": ["torn"],
        }
        for folder in ("sweeps/a/", "sweeps/b c/", "sweeps/_d/", "sweeps/a/é+%41/", ""):
            for label in (
                "16KB",
                "1MB",
                "1000KB",
                "1GB",
                "016KB",
                "99999999999999MB",
                "16kb",
                "B",
            ):
                if self.random() < 0.8:
                    files[f"{folder}{label}.txt"] = [
                        make_timing_line() for _ in range(self.randint(1, 6))
                    ]
                if self.random() < 0.8:
                    totals = ["78.945", " 12\r", "0", "0.5", "3,5", "stopped", ""]
                    files[f"{folder}{label}_time.txt"] = self.choices(
                        totals, k=self.randint(1, 3)
                    )
        rows = [
            {"file_path": path, "line_no": line_no, "line": line}
            for path, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]
        return self.sample(rows, len(rows))

    def source_images(self) -> list[dict]:
        def make_image(index: int) -> dict:
            mode, channels = self._pick(
                *[("L", 1), ("RGB", 3), ("RGBA", 4)] * 3,
                ("P", 1),
                ("rgb", 3),
                (None, 1),
            )
            height = self.randint(1, 4)
            width = self.randint(1, 5)
            pixels = bytes(
                self._pick(0, 255, self.randrange(256))
                for _ in range(height * width * channels)
            )
            corruptions = [
                {"pixels": pixels[1:]},
                {"pixels": None},
                {"height": None},
                {"height": 0, "pixels": b""},
            ]
            corruptions += [
                {"height": -height, "width": -width},
                {"height": 2**31 - 1, "width": 2**31 - 1},
            ]
            name = self._pick("scan", "Scan ", "côte", "_a+b:", "～", "\U0001f600")
            return {
                "file_path": f"images/{self._pick('', '', 'set/', 'set/deep/')}{name}{index}.tif",
                "pixel_mode": mode,
                "height": height,
                "width": width,
                "pixels": pixels,
            } | self._pick(*[{}] * 14, *corruptions)

        return [make_image(index) for index in range(50)]

    def exam_requests(self, image_paths: list[str]) -> list[dict]:
        keywords = [
            "Modality",
            "modality",
            "PatientID",
            "IssuerOfPatientID",
            "InstitutionName",
            "StudyDate",
        ]
        keywords += ["A", "A b"]

        def make_request(exam_id: int) -> dict:
            overrides = {
                keyword: self._pick("x", "", "é=;", None)
                for keyword in self.sample(keywords, 3)
            }
            return {
                "exam_id": exam_id,
                "num_images": self._pick(None, 0, -2, 1, 5, 31),
                "image_dir": self._pick(
                    None, None, "images", "images/set", "images/", "nowhere", ""
                ),
                "image_paths": self._pick(
                    None,
                    None,
                    None,
                    [],
                    [*self.sample(image_paths, 2), "nowhere.png", None],
                ),
                "image_attrs": self._pick(None, {}, overrides, overrides),
            }

        return [
            make_request(exam_id) for exam_id in [*range(-6, 40), 2**63 - 1, -(2**63)]
        ]

    def received_instances(self) -> list[dict]:
        def make_instance(arrival_id: int) -> dict:
            uid = self._pick(self.choice(_UIDS), f"2.999.8.{arrival_id + 3}")
            is_hot_key = self.random() < 0.6
            syntax = self._pick("1.2.840.10008.1.2.1", "1.2.840.10008.1.2", None)
            file_meta = {
                "media_storage_sop_instance_uid": self._pick(uid, uid, "1.2"),
                "transfer_syntax_uid": syntax,
            }
            return {
                "arrival_id": arrival_id,
                "received_at": self._moment(),
                "sop_instance_uid": uid,
                "series_instance_uid": self._pick("1.1", "1.2", "2.999.42.5.0.7", None),
                "study_instance_uid": (
                    "3.1"
                    if is_hot_key
                    else self._pick(*(f"3.{n}" for n in range(30)), "", None)
                ),
                "patient_id": (
                    "phantom"
                    if is_hot_key
                    else self._pick("phantom", "phantom", "p2", "P2", "", None)
                ),
                "patient_name": (
                    None if is_hot_key else self._pick("Test^Ann", "試験", "", None)
                ),
                "institution_name": self._pick("North", "north", None),
                "study_date": self._pick(
                    *(f"2020010{day}" for day in range(1, 6)),
                    "20200230",
                    "2020011",
                    "",
                    None,
                ),
                "modality": self._pick("CT", "CT", "MG", "XR", "ct", "", None),
                "pixel_rows": self._pick(1, 1, 1, 2**31 - 1, None),
                "pixel_columns": self._pick(2, 2, 2, 2**31 - 1, 17),
                "samples_per_pixel": 1,
                "bits_allocated": self._pick(8, 8, 8, 16, 1),
                "pixel_data": (
                    b"ab"
                    if is_hot_key
                    else self._pick(b"ab", b"abcd", b"\xff\x00", b"", None)
                ),
                "file_meta": self._pick(file_meta, file_meta, file_meta, None),
                "is_implicit_vr": self._pick(True, False, None),
                "extra": self._pick({"BodyPartExamined": "KNEE"}, {}, None),
            }

        return self._with_copies(
            [make_instance(arrival_id) for arrival_id in range(-3, 300)]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    generator = _TableGenerator(seed)
    tables = {
        name: getattr(generator, name)() for name in SCHEMAS if name != "exam_requests"
    }
    return tables | {
        "exam_requests": generator.exam_requests(
            [row["file_path"] for row in tables["source_images"]]
        )
    }


def write_rows(table_name: str, rows: list[dict], path: Path) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write each table as two Parquet part files under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        for part in range(2):
            write_rows(
                name, rows[part::2], data_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(data_dir)
