"""Synthetic labeled sentences for training the PII detector when no annotated data is available.

All values are fake and are generated by filling templates with pseudo-random characters.
"""

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medweave.functions.generic import let, map_from_dict
from medweave.llm.pii_formats import passes_luhn, passes_mod_97

# Placeholders: # is a digit, % a digit from 2 to 9, ~ a lowercase letter, ^ an uppercase letter, and ? a check digit.
# Each kind maps to its context cues, its unambiguous templates, and its ambiguous templates, which need a cue.
_PII_TEMPLATES = {
    "spelled_email": (
        ["email ", "Contact: ", "write to ", "you can reach me: "],
        [
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~~~(at)~~~~.org",
            "~~~~~## at ~~~~ dot ~~~~~~~ dot net",
            "~~~ @ ~~~~.de",
        ]
        + [
            "~~~~~~ AT ~~~~~ DOT com",
            "~~~~~~~~.##[at]~~~~#[dot]~~~~~~~[dot]com",
            "~~ at ~~~~~~~ dot org",
        ],
        [
            "~~~~~ at ~~~~~~.com",
            "~~~~ at ~~~.~~~~~.org",
            "~~~~~~ at ~~~~.~~~~~~~",
            "~~~ at ~~~~~.net",
        ]
        + ["~~ at ~~~~.com", "~~~~~~~~~ at ~~~~~~~~.de"],
    ),
    "other_ip": (
        ["IP ", "client address ", "login from ", "connected to "],
        [
            "2001:db8:#a#:##::#f#",
            "2001:0db8:##a#:0000:0000:#a#e:0###:####",
            "fe80::#c#:##ff:fe##:#b#a",
        ]
        + ["1##[.]##[.]1##[.]%", "%# dot 1## dot # dot %#", "2001:db8::#"],
        [],
    ),
    "other_card": (
        ["card number ", "Visa: ", "paid by credit card ", "Kreditkarte "],
        [
            "4###.####.####.###?",
            "5###/####/####/###?",
            "4### #### #### ###?",
            "5##############?",
            "37##.######.####?",
        ],
        [
            "4###########?",
            "%###############",
            "%### #### #### ####",
            "%###-####-####-####",
            "%#################",
        ],
    ),
    "other_phone": (
        ["call ", "Phone: ", "Tel. ", "my mobile is ", "fax ", "Telefon: "],
        [
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "%## %## ####",
            "1-%##-%##-####",
            "(%##)%##-####",
        ]
        + [
            "0%# #### ####",
            "0% ## ## ## ##",
            "(0%#) #######",
            "0%##/#######",
            "00%# %# #### ####",
            "0%### ######",
        ],
        [
            "%#########",
            "%##-####",
            "0%#########",
            "%## ### ###",
            "%#######",
            "%##########",
        ],
    ),
    "national_id": (
        ["SSN: ", "social security number ", "taxpayer number is ", "passport "],
        ["###-##-####", "%##-%#-%###"],
        ["%########", "%## %# ####"],
    ),
    "bank_account": (
        ["IBAN ", "bank account: ", "transfer to ", "Konto "],
        [
            "DE?? #### #### #### #### ##",
            "GB??^^^^##############",
            "FR?? #### #### #### #### #### ###",
        ]
        + ["NL?? ^^^^ #### #### ##", "ES??####################"],
        ["^^##############", "^^## #### #### ####", "^^####^^####^^########"],
    ),
    "birth_date": (
        ["born on ", "Date of birth: ", "DOB ", "geboren am ", "née le "],
        [],
        [
            "19##-0%-1#",
            "1#/0%/19##",
            "%.%.200#",
            "% March 19##",
            "July 1#, 19##",
            "20##-1#-2#",
            "%/1#/##",
        ],
    ),
    "street_address": (
        ["lives at ", "Address: ", "ship to "],
        [
            "%## ^~~~~ Street",
            "% ^~~~ ^~~~~~ Road",
            "%### ^~~~~~ Ave",
            "%# ^~~ Lane",
            "%# ^~~~ St",
        ],
        [
            "%# ^~~~ Drive",
            "% ^~~~~~~ Court",
            "%### ^~~~ ^~~~~ Way",
            "%## ^~~~~ Place",
            "%### ^~~~~~~ Court",
        ],
    ),
    "person_name": (
        ["Dear ", "patient ", "signed by ", "Contact "],
        [
            "Mr. ^~~~~~",
            "Dr. ^~~~ ^~~~~~~",
            "Ms ^~~~~ ^~~~",
            "Mrs ^~~~",
            "Prof. ^~~~~~~~",
            "Dr. ^~~~",
            "Mr ^~~~~",
        ],
        ["Ms ^~~~~", "Dr ^~~~~~", "Ms ^~~~", "Dr ^~~~~~~~~~~"],
    ),
}

# Hard negatives: templates that resemble PII but are not. The constants after them supply the surrounding context.
_HARD_NEGATIVE_TEMPLATES = [
    "978-#-###-#####-#",
    "%.##.####.###",
    "1#:%#:%#",
    "%#####.##",
    "0.########",
    "19##-20##",
    "# # # # # # # #",
    "%# %# %# %# %#",
    "% ### ### ###",
    "%##.%##.%##.9##",
    "#.#.#",
    "ab:#c:##:d#:#e:##",
    "%#.#####",
    "####-##-## ##",
]
# Prefixes that make the value part of a longer name or a quantity, e.g. a product version instead of a house number.
_NEGATIVE_PREFIXES_BY_KIND = {
    "street_address": ["Windows ", "the Top ", "Chapter ", "a Formula ", "in Season "],
    "person_name": ["after 250 ", "only 9 "],
}
_NON_PII_PREFIXES = [
    "order no. ",
    "Invoice ",
    "serial number ",
    "tracking id ",
    "version ",
    "total: ",
    "ref ",
]
_NEUTRAL_PREFIXES = [
    "",
    "and then ",
    "as of ",
    "Das ist ",
    "see below.\n",
    "that was, ",
    "en la ",
    "At ",
]
_NEUTRAL_SUFFIXES = ["", ".", " and so on", ", he said", "\nNext", " pour le"]
_UNITS = [" bytes", " USD", " views", " km"]


def _build_example_cases() -> list[tuple[str, str, list[str], list[str], bool]]:
    """Return ``(kind, template, prefixes, suffixes, is_pii)`` for every positive and negative case."""
    cases = [
        ("", template, _NEUTRAL_PREFIXES + _NON_PII_PREFIXES, _NEUTRAL_SUFFIXES, False)
        for template in _HARD_NEGATIVE_TEMPLATES
    ]
    for kind, (cues, unambiguous, ambiguous) in _PII_TEMPLATES.items():
        cases += [
            (kind, template, cues, _NEUTRAL_SUFFIXES, True)
            for template in unambiguous + ambiguous
        ]
        cases += [
            (kind, template, _NEUTRAL_PREFIXES, _NEUTRAL_SUFFIXES, True)
            for template in unambiguous
        ]
        cases += [
            (kind, template, _NEUTRAL_PREFIXES, _NEUTRAL_SUFFIXES + _UNITS, False)
            for template in ambiguous
        ]
        if kind in _NEGATIVE_PREFIXES_BY_KIND:
            cases += [
                (
                    kind,
                    template,
                    _NEGATIVE_PREFIXES_BY_KIND[kind],
                    _NEUTRAL_SUFFIXES,
                    False,
                )
                for template in unambiguous + ambiguous
            ]
        if kind == "person_name":
            cases += [
                (
                    kind,
                    template,
                    _NEGATIVE_PREFIXES_BY_KIND["street_address"],
                    _NEUTRAL_SUFFIXES,
                    True,
                )
                for template in unambiguous
            ]
        numeric_templates = [
            template
            for template in unambiguous + ambiguous
            if kind in ("other_phone", "national_id")
        ]
        cases += [
            (kind, template, _NON_PII_PREFIXES, _NEUTRAL_SUFFIXES, False)
            for template in numeric_templates
        ]
    return cases


def _choose_by_hash(options: Column, *salt: Column) -> Column:
    return options[F.pmod(F.xxhash64("id", *salt), F.size(options)).cast("int")]


def _fill_template(template: Column, kind: Column) -> Column:
    alphabets = {
        "#": string.digits,
        "%": string.digits[2:],
        "~": string.ascii_lowercase,
        "^": string.ascii_uppercase,
    }

    def fill_placeholder(char: Column, position: Column) -> Column:
        return _choose_by_hash(
            F.split(F.coalesce(map_from_dict(alphabets)[char], char), ""), position
        )

    def fill_check_digits(partial: Column) -> Column:
        def passes_checksum(value: Column) -> Column:
            return F.when(kind == "bank_account", passes_mod_97(value)).otherwise(
                passes_luhn(value)
            )

        width = F.regexp_count(partial, F.lit(r"\?"))
        numbers = F.sequence(F.lit(100), F.lit(199))
        candidates = F.transform(
            numbers,
            lambda n: F.regexp_replace(
                partial, F.lit(r"\?+"), F.right(n.cast("string"), width)
            ),
        )
        return F.when(width > 0, F.filter(candidates, passes_checksum)[0]).otherwise(
            partial
        )

    return let(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""),
        fill_check_digits,
    )


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` deterministic ``(text, spans)`` rows. About half have a span; the rest are hard negatives."""
    case_schema = "kind string, template string, befores array<string>, afters array<string>, personal boolean"
    field_names = [field.split()[0] for field in case_schema.split(", ")]
    cases = F.from_json(
        F.lit(
            json.dumps(
                [dict(zip(field_names, case)) for case in _build_example_cases()]
            )
        ),
        f"array<struct<{case_schema}>>",
    )
    sampled_cases = spark.range(count).select(
        "id", F.inline(F.array(_choose_by_hash(cases)))
    )
    parts = sampled_cases.select(
        "personal",
        "kind",
        _choose_by_hash(F.col("befores"), F.lit("before")).alias("before"),
        _fill_template(F.col("template"), F.col("kind")).alias("value"),
        _choose_by_hash(F.col("afters"), F.lit("after")).alias("after"),
    )
    span = F.struct(
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
        "kind",
    )
    spans = F.when(F.col("personal"), F.array(span)).otherwise(F.array())
    return parts.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
