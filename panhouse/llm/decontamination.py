"""Detect benchmark contamination in training documents using only DataFrame functions.

The benchmark's normalised n-grams are broadcast as a hash table. A single scan hashes every n-gram
of every document and probes that table, verifying each match by comparing its words. The scan emits
only the matches and one row per document, so no text is shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from panhouse.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    join_documents,
    temp_column_name,
    filter_documents,
    text_or_empty,
    with_text,
)
from panhouse.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BROADCAST_THRESHOLD_BYTES = 128 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _tokenize_words() -> Column:
    lowered = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row per distinct n-gram, with its words `gram`, hash `key` and source `items`."""
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_words().alias("words")
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_words).alias("gram"))
        .agg(collect_set("item_id").alias("items"))
        # Indexing past the end of a short n-gram returns nulls, which the hash skips.
        .withColumn("key", xxhash64(*(get("gram", i) for i in range(window_words))))
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return verified n-gram matches, keeping at least one row per document even if unmatched."""
    start, length = col("start"), F.size("gram")
    keys = [
        xxhash64(*(get("words", start + i) for i in range(size))) for size in lengths
    ]
    starts = sequence(lit(0), greatest(F.size("words") - min(lengths), lit(0)))
    is_verified = isnotnull("gram") & (
        F.slice("words", start + 1, length) == col("gram")
    )
    return (
        docs.select(*document_key_columns(), _tokenize_words().alias("words"))
        .withColumn("start", explode(starts))
        .withColumn("key", keys[0] if len(keys) == 1 else explode(array(*keys)))
        .join(broadcast(ngrams), "key", "left")
        .filter(is_verified | (start == 0))
        .select(
            *DOCUMENT_KEY,
            F.size("words").cast("long").alias("n_words"),
            when(is_verified, struct(start, (start + length).alias("end"))).alias(
                "span"
            ),
            when(is_verified, col("items")).alias("items"),
        )
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """
    pairs = arrays_zip(
        *(sort_array(spans[field]).alias(field) for field in ("start", "end"))
    )

    def merge_sorted(sorted_spans: Column) -> Column:
        def touches_next(index: Column) -> Column:
            touching = (
                get(sorted_spans, index + 1)["start"] <= get(sorted_spans, index)["end"]
            )
            return coalesce(touching, lit(False))

        return zip_with(
            F.filter(sorted_spans, lambda _, index: ~touches_next(index - 1)),
            F.filter(sorted_spans, lambda _, index: ~touches_next(index)),
            lambda first, last: struct(
                first["start"].alias("start"), last["end"].alias("end")
            ),
        )

    # The single-element array binds the pairs to a lambda variable, so they are sorted only once.
    return transform(array(pairs), merge_sorted)[0]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: float = CONTAMINATED_PERCENT,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Measure each document's overlap with a benchmark that has `item_id` and `text` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is `window_words` consecutive words of an item, or all the words of a shorter item. The
    result has the document key, `n_words`, `hit_spans` (matched ranges of word positions), `n_hit`
    (the matched word count), `items` (matched item IDs as sorted strings) and `contaminated`, which
    is true if there are matches and they cover at least `contaminated_percent` of the words.

    Null or empty text has no words, and long text is scanned in full. Duplicate documents and items
    count once, and an item with a null ID matches but is not listed. Other columns are ignored.
    An empty benchmark matches nothing, and empty `docs` returns no rows. A benchmark larger than
    `broadcast_bytes` is broadcast in chunks, with one scan per chunk.
    """
    row_bytes = 64 + sum(
        octet_length(concat_ws("", name)) + 16 * F.size(name)
        for name in ("gram", "items")
    )
    ngrams, metrics = materialize_with_metrics(
        build_benchmark_ngrams(benchmark, window_words),
        size=zeroifnull(F.sum(row_bytes)),
        lengths=collect_set(F.size("gram")),
    )
    lengths = sorted(metrics.lengths) or [window_words]
    num_chunks = math.ceil(metrics.size / broadcast_bytes)
    if num_chunks <= 1:
        matches = _find_ngram_matches(docs, ngrams, lengths)
    else:
        chunks = (
            ngrams.filter(pmod("key", lit(num_chunks)) == i) for i in range(num_chunks)
        )
        chunk_matches = [
            materialize(_find_ngram_matches(docs, chunk, lengths)) for chunk in chunks
        ]
        matches = reduce(DataFrame.union, chunk_matches)

    n_hit = col("n_hit")
    matched_words = aggregate(
        "hit_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        matches.groupBy(*DOCUMENT_KEY, "n_words")
        .agg(collect_set("span").alias("spans"), collect_set("items").alias("items"))
        .select(
            *DOCUMENT_KEY,
            "n_words",
            _merged(col("spans")).alias("hit_spans"),
            sort_array(array_distinct(flatten("items"))).alias("items"),
        )
        .withColumn("n_hit", matched_words.cast("long"))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= contaminated_percent * col("n_words")),
        )
    )


def drop_contaminated(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving other rows unchanged."""
    contaminated_keys = materialize(
        findings.filter("contaminated").select(*DOCUMENT_KEY)
    )
    return filter_documents(docs, contaminated_keys, keep=False)


def remove_matched_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows. Nulls stay null."""
    spans_col = temp_column_name("spans")
    matches, metrics = materialize_with_metrics(
        findings.filter("n_hit > 0").select(
            *DOCUMENT_KEY, col("hit_spans").alias(spans_col)
        ),
        size=zeroifnull(F.sum(64 + 32 * F.size(spans_col))),
    )

    def is_unmatched(_: Column, index: Column) -> Column:
        return ~exists(
            spans_col, lambda span: (span["start"] <= index) & (index < span["end"])
        )

    words = regexp_extract_all("text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    leading_separators = regexp_extract("text", rf"\A[{_SEPARATORS}]*", 0)
    cleaned_text = concat(
        leading_separators, array_join(F.filter(words, is_unmatched), "")
    )
    joined = join_documents(
        docs, matches, "left", broadcast=metrics.size <= BROADCAST_THRESHOLD_BYTES
    )
    text = when(isnull(spans_col), col("text")).otherwise(cleaned_text)
    return with_text(joined, text).drop(spans_col)
