"""Secret detection using three regex rules and structural validation of encoded candidates.

A long base64 or hexadecimal string is only a candidate. It is decoded and reported if its bytes
parse as a private key, a signed token or login credentials. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from panhouse.llm.batches import find_matching_texts, with_text_columns
from panhouse.llm.key_formats import (
    from_base64,
    is_basic_auth,
    is_signed_jwt,
    detect_private_key_kind,
)
from panhouse.llm.spans import SPANS_TYPE, Span, spans_to_arrow

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "rsa", "dsa", "ec", "pkcs", "openssh", "openpgp", "jwt", "login")

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Each rule's pattern and the minimum length of its first capture group.
_BASE_RULES = {
    "assign": (re.compile(_ASSIGNMENT + "([A-Za-z0-9+/_.=-]+)", re.ASCII), 12),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile("([0-9a-f]{16,})"), 16),
}

_BASE64 = "[A-Za-z0-9+/_-]"
_URL_SAFE = "[A-Za-z0-9_-]"
# A line break, literal or escaped inside a quoted string, and the indentation after it.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"

_ARMOURED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]|-(?!----))*+)-----END \1-----"
)
_ARMOUR_METADATA = re.compile(r"^[\w-]+: .*$|^=[A-Za-z0-9+/]{4}$", re.MULTILINE)
_BASE64_RUN = re.compile(
    rf"{_BASE64}{{40,}}+(?:{_LINE_BREAK}(?!-----){_BASE64}++)*+={{0,2}}"
)
_BASE64_LINE = re.compile(rf"(?:{_LINE_BREAK})?({_BASE64}++={{0,2}})")
_JWT = re.compile(
    rf"(?<!{_URL_SAFE})(?=({_URL_SAFE}{{12,}}+\.{_URL_SAFE}++\.{_URL_SAFE}{{43,}}))"
)
_BASIC_AUTH = re.compile(r"\b[Bb]asic ([A-Za-z0-9+/]{8,}={0,2})")
_HEX = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})++)")

# RE2 prefilter that matches every text containing a detectable secret.
_PREFILTER_PATTERN = (
    f"{_ASSIGNMENT}|AKIA|[0-9a-f]{{16}}|{_BASE64}{{40}}|-----BEGIN|[Bb]asic "
)


def _classify_encoded(encoded: str) -> str | None:
    """Return a candidate's secret kind, if any. Recurses on decoded text, which is always shorter."""
    hex_match = _HEX.fullmatch(encoded)
    data = bytes.fromhex(hex_match[1]) if hex_match else from_base64(encoded)
    if kind := detect_private_key_kind(data):
        return kind
    nested_span = (
        next(find_confirmed_spans(data.decode()), None)
        if data and data.isascii()
        else None
    )
    return nested_span and nested_span.kind


def _candidate_blocks(run: re.Match) -> Iterator[list[re.Match]]:
    """Yield the groups of lines in a base64 run that could form one encoded value.

    Wrapped data has equal-width lines and an optional shorter last line, which could also be the
    first word of the following text. Both groupings are tried, then each line on its own.
    """
    lines, start = list(_BASE64_LINE.finditer(run.string, *run.span())), 0
    for stop in range(1, len(lines) + 1):
        if stop == len(lines) or len(lines[stop][1]) != len(lines[start][1]):
            yield from (lines[start:stop], lines[start : stop + 1])
            yield from ([line] for line in lines[start:stop] if stop - start > 1)
            start = stop


def find_confirmed_spans(text: str) -> Iterator[Span]:
    """Yield spans of encoded keys, tokens and credentials, including any ASCII armour."""

    def mask_armoured_key(match: re.Match) -> str:
        body = _ARMOUR_METADATA.sub("", re.sub(_LINE_BREAK, "\n", match[2]))
        if not (kind := detect_private_key_kind(from_base64("".join(body.split())))):
            return match[0]
        armoured_spans.append(Span(kind, *match.span()))
        return " " * len(match[0])

    armoured_spans: list[Span] = []
    text = _ARMOURED_BLOCK.sub(mask_armoured_key, text)
    last_end = 0
    yield from armoured_spans
    for run in _BASE64_RUN.finditer(text):
        for block in _candidate_blocks(run):
            start, end = block[0].start(1), block[-1].end(1)
            if start >= last_end and (
                kind := _classify_encoded("".join(line[1] for line in block))
            ):
                last_end = end
                yield Span(kind, start, end)
    for match in _JWT.finditer(text):
        if is_signed_jwt(match[1]):
            yield Span("jwt", *match.span(1))
    for match in _BASIC_AUTH.finditer(text):
        if is_basic_auth(from_base64(match[1])):
            yield Span("login", *match.span(1))


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each base rule's full matches, leftmost and non-overlapping, skipping short ones."""
    for kind, (pattern, min_length) in _BASE_RULES.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(), is_base=True)


def _scan(texts: pa.StringArray) -> list[pa.Array]:
    spans_per_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for index, text in find_matching_texts(texts, _PREFILTER_PATTERN):
        spans_per_text[index] = [*find_base_spans(text), *find_confirmed_spans(text)]
    return [spans_to_arrow(spans_per_text)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the secrets found in the full text, sorted by position.

    Base rule matches have `is_base` set: assignments to a name such as `password` (the span starts
    at the name), access key ids, and long lowercase hexadecimal strings. Spans of different kinds
    may overlap or coincide, and all are kept. Null and empty texts have no spans. All rows are
    preserved, including duplicates and those with a null `doc_id`. Empty input gives empty output.
    """
    return with_text_columns(docs, _scan, f"spans {SPANS_TYPE}")
