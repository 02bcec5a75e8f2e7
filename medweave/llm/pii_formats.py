"""PII formats: strict formats that are always redacted, and loose formats that only produce candidate spans.

Repeated groups in the patterns are possessive or bounded, and matches begin only at the start of a character run,
so matching takes linear time and cannot overflow the stack on long words or numbers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PiiFormat(NamedTuple):
    """A regex pattern, a validator for its matches, and the context cues that typically precede a match."""

    pattern: str
    check: Callable[[Column], Column] = lambda value: F.lit(True)
    cue: str = ""
    has_digit: bool = (
        True  # Every match contains a digit, so texts without digits are skipped.
    )


def extract_digits(value: Column) -> Column:
    """Remove everything except ASCII digits from ``value``."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Return whether ``value`` passes the Luhn checksum for payment cards. It must contain at least one digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(extract_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def passes_mod_97(value: Column) -> Column:
    """Return whether an IBAN has valid mod-97 check digits."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(10, 15)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, "[^0-9]+"),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_START = "(?<![0-9A-Za-z])"
_END = "(?![0-9A-Za-z])"
_AT = r"(?: ?[\[({<](?:at|AT)[\])}>] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[\[({<](?:dot|DOT|\.)[\])}>] ?| (?:dot|DOT) |\.)"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
# Unambiguous street suffixes, and ambiguous ones that also end many other names.
_STREET = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Boulevard|Blvd"
_MAYBE_STREET = "Drive|Way|Court|Place"
_NAME = r"\p{Lu}\p{Ll}{1,20}"

BASE_FORMATS = {
    "email": PiiFormat(
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        has_digit=False,
    ),
    "ip": PiiFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": PiiFormat(r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": PiiFormat(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}

# Cues are word prefixes in English, German, French and Spanish.
LOOSE_FORMATS = {
    "spelled_email": PiiFormat(
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        _regex_validator(r"\b(?:com|org|net|edu|gov|info|[a-z]{2})$"),
        "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
        has_digit=False,
    ),
    "other_ip": PiiFormat(
        rf"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{{0,4}}:){{2,7}}[0-9A-Fa-f]{{1,4}}{_END}"
        rf"|{_START}[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}{_END}",
        lambda value: F.when(
            value.contains(":"), value.rlike("::|(?::[^:]*){7}")
        ).otherwise(_has_valid_octets(value)),
        "ip|host|client|login|connect",
    ),
    "other_card": PiiFormat(
        rf"{_START}(?:[0-9]{{4}}(?:[ ./-]?[0-9]{{4}}){{3}}|[0-9](?:[ .-]?[0-9]){{12,18}}){_END}",
        passes_luhn,
        "card|visa|mastercard|amex|credit|debit|kreditkarte|carte|tarjeta",
    ),
    "other_phone": PiiFormat(
        rf"{_START}[+(]?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,14}}{_END}",
        _regex_validator(
            r"^(?:\+?1[ .-])?\(?[0-9]{3}[ ).-]+[0-9]{3}[ .-][0-9]{4}$|^[+(]?0[0-9]+[ )./-]"
        ),
        "tel|phone|call|mobile|cell|fax|dial|contact|handy|téléphone|móvil",
    ),
    "national_id": PiiFormat(
        rf"{_START}[0-9]{{3}}[ .-]?[0-9]{{2}}[ .-]?[0-9]{{4}}{_END}",
        _regex_validator(
            r"^(?!000|666|9)[0-9]{3}([ .-]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}$"
        ),
        "ssn|social security|tax id|taxpayer|national id|passport",
    ),
    "bank_account": PiiFormat(
        rf"{_START}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_END}",
        passes_mod_97,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    "birth_date": PiiFormat(
        rf"{_START}(?:[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{1,4}}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [0-9]{{4}}){_END}",
        _regex_validator("(?:19|20)[0-9]{2}"),
        "born|birth|dob|geboren|geburt|née? le|naissance|nacimiento|nacid",
    ),
    "street_address": PiiFormat(
        rf"{_START}[0-9]{{1,5}} (?:{_NAME} ){{1,3}}(?:{_STREET}|{_MAYBE_STREET}){_END}",
        _regex_validator(f" (?:{_STREET})$"),
        "live|address|resid|home|ship|deliver",
    ),
    "person_name": PiiFormat(
        rf"(?<![\p{{L}}0-9])(?:Mrs?|Ms|Dr|Prof)\.? {_NAME}(?: {_NAME})?(?!\p{{L}})",
        _regex_validator(r"^(?:Mr|Prof|..\.|.. \S+ )"),
        "name|dear|patient|signed|contact",
        has_digit=False,
    ),
}

# Context that marks a number as non-PII: a preceding cue such as "order", or a trailing unit.
NON_PII_CUE_PATTERN = "order|invoice|isbn|serial|sku|part|ticket|tracking|version|build|release|total|price|timestamp|ref"
UNIT_PATTERN = (
    r"%|(?:[kmgt]i?b|bytes|ms|km|kg|usd|eur|dollars|rows|units|views|people)\b"
)
