"""Fallback parser for the rare JSON that exceeds a variant's size, depth or precision limits.

Values are split into substrings without conversion, which preserves their source text exactly.
"""

import hashlib
import json
import re
from collections.abc import Iterator

# Maximum key, string and number lengths and nesting depth that Spark's parser always accepts.
MAX_KEY = 49_000
MAX_STRING = 4_000_000
MAX_NUMBER = 900
MAX_DEPTH = 500

_TOKEN = re.compile(
    r'(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
    r"|(?P<word>true|false|null)|[^ \t\r\n]"
)
_VALUE_STARTS = {"string", "number", "word", "[", "{"}
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def elements(text: str) -> list[str] | None:
    """Return an array's raw elements, or None for non-arrays. Invalid JSON raises ValueError."""
    raw_values = [value for _, value in _children(text)]
    return raw_values if text.lstrip().startswith("[") else None


def members(text: str) -> dict[str, str] | None:
    """Return raw values by key, keeping the last of duplicate keys, or None for non-objects."""
    return (
        {as_text(key): value for key, value in _children(text)}
        if text[0] == "{"
        else None
    )


def as_text(value: str) -> str | None:
    """Decode a JSON string, convert JSON null to None, and return other values unchanged."""
    if value[0] == '"':
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value


def stand_in(value: str) -> str:
    """Return JSON that Spark can parse, replacing oversized or deeply nested parts with digests.

    If the result is still too large, lower the string length limit first, then the depth limit.
    """
    limits = (
        (MAX_DEPTH, MAX_STRING),
        *((depth, MAX_NUMBER) for depth in (MAX_DEPTH, 3, 2, 1, 0)),
    )
    candidates = (_abbreviate_json(value, *limit) for limit in limits)
    return next(candidate for candidate in candidates if len(candidate) <= MAX_STRING)


def _abbreviate_json(value: str, max_depth: int, max_string_length: int) -> str:
    parts, subtree_start = [], 0
    for kind, depth, token in _tokens(value):
        if depth > max_depth:
            continue
        if depth == max_depth and kind in _CLOSING_BRACKETS:
            subtree_start = token.start()
        elif depth == max_depth and kind in _CLOSING_BRACKETS.values():
            parts.append(_digest(value[subtree_start : token.end()]))
        elif kind == "number" and len(token[0]) > MAX_NUMBER:
            parts.append(repr(float(token[0])).replace("inf", "1e999"))
        else:
            limit = MAX_KEY if kind == "key" else max_string_length
            parts.append(_digest(token[0]) if len(token[0]) > limit else token[0])
    return "".join(parts)


def _digest(text: str) -> str:
    return f'"sha256:{hashlib.sha256(text.encode()).hexdigest()}"'


def _children(text: str) -> Iterator[tuple[str | None, str]]:
    """Yield the key, if any, and the raw text of each direct child of an array or object."""
    key, start = None, 0
    for kind, depth, token in _tokens(text):
        if depth != 1 or kind in ",:":
            continue
        if kind == "key":
            key = token[0]
        elif kind in _CLOSING_BRACKETS:
            start = token.start()
        else:
            yield key, text[start : token.end()] if kind in "]}" else token[0]


def _tokens(text: str) -> Iterator[tuple[str, int, re.Match]]:
    """Validate the JSON syntax and yield each token with its kind and nesting depth."""
    bracket_stack: list[str] = []
    allowed_kinds = _VALUE_STARTS
    for token in _TOKEN.finditer(text):
        kind = token.lastgroup or token[0]
        kind = "key" if kind == "string" and "key" in allowed_kinds else kind
        if kind not in allowed_kinds:
            raise ValueError(f"invalid JSON at character {token.start()}")
        if kind in "]}":
            bracket_stack.pop()
        yield kind, len(bracket_stack), token
        if kind in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[kind])
            allowed_kinds = {"key", "}"} if kind == "{" else _VALUE_STARTS | {"]"}
        elif kind == "key":
            allowed_kinds = {":"}
        elif kind in ",:":
            allowed_kinds = (
                {"key"} if (kind, bracket_stack[-1]) == (",", "}") else _VALUE_STARTS
            )
        else:
            allowed_kinds = {",", bracket_stack[-1]} if bracket_stack else set()
    if allowed_kinds:
        raise ValueError("the JSON text ends early")
