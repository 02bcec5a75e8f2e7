"""Strict JSON parsing and serialization that preserves number literals exactly."""

import json
from typing import NoReturn


class RawNumber(str):
    """A JSON number kept as its original literal text."""


def escape_surrogates(text: str) -> str:
    """Backslash-escape surrogate code points, which UTF-8 cannot encode."""
    return text.encode(errors="backslashreplace").decode()


def render(value: object) -> str:
    """Serialize ``value`` as compact JSON with sorted keys and minimal escaping."""
    if isinstance(value, RawNumber):
        return str(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{render(key)}:{render(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(render, value)) + "]"
    return escape_surrogates(json.dumps(value, ensure_ascii=False))


def _raise_invalid_json(found: str) -> NoReturn:
    raise ValueError(f"not valid JSON at {found!r}")


def parse_object(text: str) -> dict:
    """Parse a JSON object, keeping the last value of duplicate keys. Raise ``ValueError`` for any other input."""
    value = json.loads(
        text,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_raise_invalid_json,
    )
    return value if isinstance(value, dict) else _raise_invalid_json(text[:20])
