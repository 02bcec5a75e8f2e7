"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from medweave.llm.boosting import find_best_threshold, fit_boosted_trees
from medweave.llm.pii import redact_personal_data, train_detector
from medweave.llm.pii_examples import generate_synthetic_examples
from medweave.llm.queries import personal_data_report
from medweave.sources.scratch import materialize
from tests.llm.support import (
    write_data_dir,
    documents,
    span_digest,
    with_colliding_columns,
)
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_sorted_rows,
    sample_dir,
    read_sample_rows,
)

BASE_COLUMNS = ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")


def find_base_spans(text):
    def reversed_digits(value):
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_valid_card(value):
        doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits(value)[1::2])
        return (
            14 <= len(reversed_digits(value)) <= 19
            and (sum(reversed_digits(value)[::2]) + sum(doubled)) % 10 == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(reversed_digits(value)) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in formats.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )


def expected_report(rows):
    return [
        (doc_id, *span_digest(find_base_spans(text), ["email", "ip", "card", "phone"]))
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def test_base_spans_match_regex_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    parts = ["4111", "1111", "0", "000255", "256", "1.", "2.", ".", " ", "-", "+1", "("]
    parts += ["@", "a.b", "_", "😀", "\n", "x@y.z"]
    rows = [(n, "".join(rng.choices(parts, k=80))) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (None, "a@b.c_d@e.f"),
        (7, "1.2.3.4.5.6.7.8"),
        rows[8],
        (402, "9" * 30 + ".1.1.1"),
    ]
    rows += [(403, "é a@b.c " * 20_000), (404, "a@b" + ".c" * 100_000)]
    # These rows contain no matches, but the reference regex search would take quadratic time on them.
    slow_rows = [
        (405, "7" * 300_000),
        (406, "x" * 300_000 + "@"),
        (407, "+" + "1-" * 20_000),
    ]
    data_dir = write_data_dir(
        tmp_path, documents=with_colliding_columns(documents(spark, rows + slow_rows))
    )
    report_df = personal_data_report(spark, data_dir)
    assert_rows_equal(
        report_df.select(*BASE_COLUMNS),
        expected_report(rows + [(doc_id, "") for doc_id, _ in slow_rows]),
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(report_df))


def test_sample_spans_match_base_spans_except_for_adjacent_cards(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows("sf0.01", "documents")
    }
    report_df = materialize(personal_data_report(spark, sample_dir("sf0.01")))
    assert_rows_equal(report_df.select(*BASE_COLUMNS), expected_report(texts.items()))
    for doc_id, spans in collect_sorted_rows(
        report_df.filter("sha2(spans, 256) != base_sha256"), "doc_id", "spans"
    ):
        detected = {
            (kind, int(start), int(end))
            for kind, start, end in (span.split(":") for span in spans.split(","))
        }
        for _, start, end in detected ^ set(find_base_spans(texts[doc_id])):
            assert list(find_base_spans(texts[doc_id][start:end])) == [
                ("card", 0, end - start)
            ]


def test_redaction_depends_on_format_and_context(spark, detector):
    redactions = {
        "😀 write to jo.doe [at] example [dot] org today": "😀 write to [SPELLED_EMAIL] today",
        "please call 2025550143 soon": "please call [OTHER_PHONE] soon",
        "it was (202) 555-0143, she said": "it was [OTHER_PHONE], she said",
        "his is 219-09-9999 now": "his is [NATIONAL_ID] now",
        "use 4111.1111.1111.1111 here": "use [OTHER_CARD] here",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [BANK_ACCOUNT] now",
        "seen 2001:db8::8a2e:370:7334 twice": "seen [OTHER_IP] twice",
        "was born on 1984-03-12.": "was born on [BIRTH_DATE].",
        "Dr. Ada Quill lives at 12 Madeup Street.": "[PERSON_NAME] lives at [STREET_ADDRESS].",
        "+1 (202) 555-0143 or jo@example.org from 192.0.2.7": "[PHONE] or [EMAIL] from [IP]",
    }
    non_pii_texts = [
        "order no. 2025550143 shipped",
        "released on 1984-03-12.",
        "2025550143 bytes",
        "meet at 10:30:15",
    ]
    cases = redactions | {text: text for text in [*non_pii_texts, "", None]}
    redacted_df = redact_personal_data(
        with_colliding_columns(documents(spark, enumerate(cases))), detector
    )
    assert_rows_equal(
        redacted_df.select("text", "redacted_text", "key"),
        [(*case, "extra") for case in cases.items()],
    )


# Handwritten, not generated from the training templates. Angle brackets mark the PII spans.
SENTENCES = {
    "person_name": [
        *(
            "Yesterday <Mrs. Okafor> rang twice.",
            "I asked <Dr. Lena Voss> about it",
            "Dear <Ms Tanaka>, thank you",
        ),
        *(
            "a talk by <Prof. Quill>",
            "and <Mr Abernathy> agreed",
            "Why LLMs Are Useful",
            "how to learn Ms Excel fast",
        ),
        *(
            "Two ATMs Were Emptied",
            "a can of Dr Fizz, please",
            "It Took 200 Ms Longer",
            "Our CRMs Compared",
        ),
    ],
    "street_address": [
        *(
            "she moved to <48 Larkspur Avenue> in May",
            "deliver it to <7 Old Mill Way> please",
            "at <901 Quince St>.",
        ),
        *(
            "my address is <15 Heron Drive>",
            "Windows 10 Hard Drive repair",
            "the 2019 Supreme Court ruling",
        ),
        *(
            "our Top 10 Wall Street films",
            "it won 1 First Place ribbon",
            "a 4 Wheel Drive truck",
        ),
    ],
    "other_phone": [
        "ring <(415) 555-0134> today",
        "Tel: <030 5550 1234>",
        "4155550134 rows",
        "ref 415-555-0134",
    ],
    "birth_date": [
        "she was born <4 June 1991> here",
        "DOB: <03/11/1975>",
        "the sale ends 03/11/2025",
    ],
    "spelled_email": [
        "mail <kim at madeup dot org> now",
        "see <lee(at)madeup.net>",
        "we met at madeup.com's stand",
    ],
    "national_id": ["her SSN is <219-09-9998>.", "serial 219099998 is void"],
}


@pytest.mark.parametrize("kind", SENTENCES)
def test_redacts_only_pii_in_handwritten_sentences(spark, detector, kind):
    cases = [
        (re.sub("[<>]", "", text), re.sub("<.*>", f"[{kind.upper()}]", text))
        for text in SENTENCES[kind]
    ]
    redacted_df = redact_personal_data(
        documents(spark, enumerate(text for text, _ in cases)), detector
    )
    assert_rows_equal(redacted_df.select("text", "redacted_text"), cases)


def test_detector_is_accurate_on_unseen_examples(spark, detector):
    unseen_df = generate_synthetic_examples(spark, 7_000).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    is_correct = (F.size("personal_data") > 0) == (F.size("spans") > 0)
    assert (
        redact_personal_data(unseen_df, detector)
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.95
    )


def test_fitted_probabilities_are_calibrated_and_match_spark_expression(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (8_000, 3))
    true_probs = np.where((features[:, 0] > 3) ^ (features[:, 1] > 5), 0.9, 0.2)
    model, fitted_probs = fit_boosted_trees(
        features,
        rng.random(len(features)) < true_probs,
        np.arange(len(features)) % 4 == 0,
        count=10,
        depth=2,
    )
    assert np.abs(fitted_probs - true_probs).mean() < 0.03
    features_df = spark.createDataFrame(
        enumerate(features[:50].tolist()), "n int, features array<int>"
    )
    assert_rows_equal(
        features_df.select("n", model.probability(F.col("features"))),
        enumerate(fitted_probs[:50].tolist()),
    )


def test_threshold_decreases_as_recall_weight_increases():
    probabilities = np.array([0.9, 0.8, 0.4, 0.4, 0.4, 0.1])
    labels = np.array([1, 1, 1, 0, 0, 0], bool)
    assert [
        find_best_threshold(probabilities, labels, weight) for weight in (0.5, 3)
    ] == pytest.approx([0.6, 0.25])


def test_empty_input_returns_no_rows_and_fails_training(spark, detector):
    assert (
        collect_sorted_rows(redact_personal_data(documents(spark, []), detector)) == []
    )
    with pytest.raises(ValueError, match="no candidate"):
        train_detector(generate_synthetic_examples(spark, 0))
