"""Base rules, candidate patterns and feature extraction for personal data detection."""

import ipaddress
import re
from collections.abc import Iterator
from string import ascii_uppercase

import regex

from panhouse.llm.spans import Span

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate", "address", "name")

# Keywords that tend to precede each kind of personal data, and those that suggest a false positive.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail write contact reach courriel correo",
    "ip": "ip host client login logged connected",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "birthdate": "born birth birthday dob geboren né née nacido nacida",
    "address": "address lives live home ship deliver adresse dirección",
    "name": "dear patient signed met customer thanks",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "order invoice serial tracking ticket part isbn version build release released published "
    "updated total price checksum commit page section"
)

_DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(written: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    normalised = re.sub("[^0-9A-Z]", "", written)
    return (
        int(
            "0"
            + "".join(str(int(char, 36)) for char in normalised[4:] + normalised[:4])
        )
        % 97
    )


def _extract_digits(written: str) -> str:
    return "".join(_DIGIT.findall(written))


def _is_ip(written: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in written.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    return 13 <= len(digits := _extract_digits(written)) <= 19 and passes_luhn(digits)


# A (pattern, validator) pair per kind. (*SKIP) does not affect the matches: it only stops the
# regex engine from retrying inside a failed run, which would take quadratic time.
_BASE_RULES = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda written: 9 <= len(_extract_digits(written)) <= 15,
    ),
}

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_CAPITALISED = r"[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
_STREET = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court)"
_TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Mx",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sra",
    "name is",
)
_AFTER_TITLE = "|".join(
    rf"(?<=\b{title}{dot} )" for title in _TITLES for dot in ("", r"\.")
)

# High-recall patterns whose matches may overlap; the classifier filters them. Lengths are bounded.
_CANDIDATE_PATTERNS = {
    kind: re.compile(rf"(?<![\w@])(?:{pattern})(?![\w@])")
    for kind, pattern in {
        "email": rf"(?i:\w[\w.+-]{{0,63}}+{_AT}(?:[\w-]{{1,63}}+{_DOT}){{1,4}}[^\W\d_]{{2,12}})",
        "ip": r"(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}|(?:[0-9]{1,3}\[?\.\]?){3}[0-9]{1,3}",
        "card": r"[0-9](?:[ .-]?[0-9]){12,18}",
        "phone": r"\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}",
        "ssn": r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}",
        "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        "birthdate": rf"[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{2,4}}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [0-9]{{4}}",
        "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}}? {_STREET}",
        "name": rf"(?=[A-ZÀ-Þ])(?:{_AFTER_TITLE}){_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}}",
    }.items()
}

# RE2 prefilter that matches every line containing a base rule or candidate pattern match.
PREFILTER_PATTERN = (
    rf"[0-9@]|:[A-Fa-f]*:|(?i:{_AT}[\pL\pN_-]+{_DOT}[\pL\pN_-])"
    rf"|(?:{'|'.join(_TITLES)})\.? [A-ZÀ-Þ]"
)


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield each base rule's leftmost non-overlapping matches, dropping any that fail validation."""
    for kind, (pattern, is_valid) in _BASE_RULES.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Span(kind, *match.span(), is_base=True)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield a span for every candidate pattern match."""
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Span(kind, *match.span())


_CONTEXT_CHARS = 48
_WORD = re.compile(r"[^\W\d_]+(?:-mail)?")
_CUE_WORDS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_OTHER_CUE_WORDS = frozenset(NEGATIVE_CONTEXT_KEYWORDS.split())
_ALL_CUE_WORDS = frozenset().union(*_CUE_WORDS.values())
_STANDARD_FORMATS = {
    "email": r".*(?:@|[\[({]at[\])}]| dot ).*",
    "phone": r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
    r"|0[1-9](?:[ .][0-9]{2}){4}|\+.*",
    "ssn": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "birthdate": r".*(?:19|20)[0-9]{2}.*",
    "address": r"[1-9].*",
    "name": r".+ .+",
}


def _is_well_formed(kind: str, written: str) -> bool:
    match kind:
        case "card":
            return _is_card(written)
        case "iban":
            return iban_remainder(written) == 1
        case "ip":
            try:
                return (
                    ipaddress.ip_address(re.sub(r"[\[\]]", "", written)).packed[0] > 0
                )
            except ValueError:
                return False
    return bool(re.fullmatch(_STANDARD_FORMATS[kind], written, re.IGNORECASE))


def features(text: str, span: Span) -> list[float]:
    """Extract format and context features for a candidate span."""
    span_text = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    preceding_words = _WORD.findall(left_context.lower())[::-1]
    groups = re.findall(r"[^\W_]+", span_text)
    digits = _extract_digits(span_text)

    def score_proximity(keywords: frozenset[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in keywords
            ),
            0.0,
        )

    positive_score = score_proximity(_CUE_WORDS[span.kind])
    negative_score = score_proximity(_OTHER_CUE_WORDS)
    return [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span.kind, span_text),
        len(span_text),
        len(digits),
        len(set(digits)),
        digits.startswith("0"),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        *(span_text.count(separator) for separator in " .-/:("),
        sum(char in ascii_uppercase for char in span_text),
        positive_score,
        negative_score,
        positive_score
        - max(negative_score, score_proximity(_ALL_CUE_WORDS - _CUE_WORDS[span.kind])),
        bool(re.search(r"(?:[0-9][ .,/-]|[#$€£=])\Z", left_context)),
        bool(re.match(r"[ .,/-][0-9]| ?[%€]", right_context)),
    ]
