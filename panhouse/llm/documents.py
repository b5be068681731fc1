"""The document schema that operators expect, with helpers to join and filter documents.

A document is a row with an integer `doc_id` and a `text`. Other columns are passed through, unless
an operator overwrites them with an output column of the same name. Rows with the same `doc_id` and
`text`, under null-safe equality, are duplicates of one document.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, when, xxhash64

# The key that identifies a document in tables that do not store its text.
DOCUMENT_KEY = ("doc_id", "text_hash")

# A document key is two numbers, so this many keys take tens of megabytes.
BROADCAST_DOCUMENTS = 1_000_000


def temp_column_name(label: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:8]}"


def text_or_empty() -> Column:
    """Return `text`, with null as an empty string and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_key_columns() -> list[Column]:
    """Return the expressions that compute `DOCUMENT_KEY` from a document."""
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def join_documents(
    docs: DataFrame, other: DataFrame, how: str, broadcast: bool
) -> DataFrame:
    """Join documents to a table keyed by `DOCUMENT_KEY`."""
    id_col = temp_column_name("id")
    hash_col = temp_column_name("hash")
    other = other.withColumnsRenamed({"doc_id": id_col, "text_hash": hash_col})
    join_condition = [
        col("doc_id").eqNullSafe(col(id_col)),
        document_key_columns()[1] == col(hash_col),
    ]
    return docs.join(
        F.broadcast(other) if broadcast else other, join_condition, how
    ).drop(id_col, hash_col)


def filter_documents(docs: DataFrame, doc_keys: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the documents listed in a materialized table of document keys.

    A small table is broadcast to avoid shuffling text. A large one is joined on the document key,
    which avoids skew however many documents share the same text.
    """
    should_broadcast = doc_keys.count() <= BROADCAST_DOCUMENTS
    return join_documents(
        docs,
        doc_keys.select(*DOCUMENT_KEY),
        "semi" if keep else "anti",
        should_broadcast,
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace `text` and update `n_chars`, if present, for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(text != col("text"), length).otherwise(col("n_chars"))
    return docs.withColumns(updates)
