"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an ble ción der é ed ha ing ly ñ on öß re sch th wh".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate random pseudo-words, some capitalised and some followed by punctuation."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice([word] * 6 + [word.capitalize(), f"{word},", f"{word}.\n"])

    return " ".join(generate_word() for _ in range(num_words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


# Null, empty and very long texts, a duplicate text, a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(60_000)),
    (5, "the same words twice"),
    (6, "the same words twice"),
    (7, generate_text(30, 7)),
    (7, generate_text(30, 7)),
    (7, generate_text(30, 8)),
    (None, generate_text(30, 9)),
    (-(2**63), "漢字 😀 \x00 İ"),
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "words start key gram items spans part begin ids fingerprint root component_id text_hash score "
    "restored toxic n_tokens turns payload digest original vector shard length count"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns."""
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a documents DataFrame from `EDGE_CASE_ROWS`, with conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_ROWS, "doc_id long, text string")
    )
