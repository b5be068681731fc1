"""Synthetic training examples for the personal data classifier, for corpora without annotations.

All values are randomly generated. Personal data and hard negatives are embedded in filler words,
with and without a context keyword, so that the model learns to weigh format against context.
"""

import random
import re
from collections.abc import Iterator, Sequence

from panhouse.llm.personal_patterns import (
    CONTEXT_KEYWORDS,
    NEGATIVE_CONTEXT_KEYWORDS,
    iban_remainder,
    passes_luhn,
)
from panhouse.llm.spans import Span

# Placeholders: # is a digit, % a non-zero digit, ~ a hex digit, * a word, ^ a capitalised word,
# ? a Luhn check digit and !! the IBAN check digits. < marks the start of the personal data span.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "*.* [at] * [dot] com",
        "*(at)*(dot)org",
        "*## at * dot net",
        "* @ *.de",
        "*é@*.fr",
    ],
    "ip": [
        "2~~~:~~~:~~~~:~:~~~~:~~:~~~~:~~~~",
        "2~~~:~~~::~~~~:~",
        "1##[.]%#[.]#[.]%#",
    ],
    "card": ["4###.####.####.###?", "5### #### #### ###?", "3#############?"],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "+%# ### ###",
    ],
    "ssn": ["1##-%#-%###", "4##-#%-###%", "5##-%%-#%##"],
    "iban": [
        "DE!! #### #### #### #### ##",
        "GB!!ABCD##############",
        "ES!!####################",
    ],
    "address": ["%# ^ Street", "%## ^ ^ Avenue", "%### ^ Rd", "% ^ Lane"],
    "name": ["Mr. <^ ^", "Dr <^", "Mrs <^ ^-^", "my name is <^ ^", "Frau <^"],
}
# These count as personal data only when preceded by a context keyword of the same kind.
_AMBIGUOUS_TEMPLATES = {
    "email": ["* at *.com", "* at *.*.org"],
    "card": ["4###############", "5### #### #### ####", "####-####-####-####"],
    "phone": ["%#########", "0### #######", "%##-####", "%## ### ###", "0##/#######"],
    "ssn": ["%########", "%## ## ####"],
    "iban": ["DE## #### #### #### #### ##", "FR#########################"],
    "birthdate": [
        "19##-0%-1#",
        "1#/0%/19##",
        "%.%.200#",
        "% March 19##",
        "July 2#, 19##",
    ],
}
_NEGATIVE_TEMPLATES = [
    "%.%#.%##%.%#",
    "1#:%#:%#",
    "::~~~",
    "9##.%#.%.3##",
    "%.###.###.###",
    "%#.######",
    "978-#-##-######-#",
    "%# %# %# %# %# %# %# %#",
    "19##-20##",
    "000-00-0000",
    "20##-0%-1#",
]


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice("0123456789"),
        "%": lambda: rng.choice("123456789"),
        "~": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: rng.choice(words),
        "^": lambda: rng.choice(words).capitalize(),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    if "?" in template:
        digits = re.sub("[^0-9]", "", value)
        value = value.replace(
            "?", next(d for d in "0123456789" if passes_luhn(digits + d))
        )
    if "!!" in template:
        value = value.replace(
            "!!", f"{98 - iban_remainder(value.replace('!!', '00')):02}"
        )
    return value


def generate_synthetic_examples(
    words: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (sentence, spans) pairs using lowercase `words` as filler. Negatives have no spans."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        templates = rng.choice(
            [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES]
        )
        kind = rng.choice(list(templates))
        template = rng.choice(templates[kind])
        keywords = CONTEXT_KEYWORDS[kind].split()
        is_personal = templates is _UNAMBIGUOUS_TEMPLATES or rng.random() < 0.35
        if not is_personal:
            template = rng.choice([template, template, rng.choice(_NEGATIVE_TEMPLATES)])
            keywords = NEGATIVE_CONTEXT_KEYWORDS.split()
        prefix_words = rng.choices(words, k=rng.randrange(8))
        if (is_personal and templates is _AMBIGUOUS_TEMPLATES) or rng.random() < 0.5:
            keyword = rng.choice(keywords) + rng.choice(["", "", ":"])
            prefix_words += [keyword, *rng.choices(words, k=rng.randrange(3))]
        title, _, value = _fill_template(template, words, rng).rpartition("<")
        prefix = " ".join([*prefix_words, title])
        suffix = rng.choice([" ", ", ", ". "]) + " ".join(rng.choices(words, k=4))
        spans = (
            [Span(kind, len(prefix), len(prefix) + len(value))] if is_personal else []
        )
        yield prefix + value + suffix, spans
