"""Queries that run the corpus operators with production settings on a data directory's tables.

The directory contains `documents`, `labels`, `benchmark`, `embeddings` and `pages` as NAME.parquet.
To keep results compact, queries return digests in place of the texts or ids an operator produces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    substring_index,
    when,
)

from panhouse.llm import personal_patterns, secret_scan, warc
from panhouse.llm.decontamination import find_contamination
from panhouse.llm.neighbours import build_index, find_nearest_neighbours
from panhouse.llm.packing import pack_documents
from panhouse.llm.personal_data import find_personal_data, fit_personal_data_model
from panhouse.llm.simhash import find_near_duplicates
from panhouse.llm.spans import format_spans
from panhouse.llm.token_counts import count_tokens, read_pieces
from panhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from panhouse.llm.vocabularies import tokenizer_path
from panhouse.sources.dataset import get_table_path
from panhouse.sources.scratch import make_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

NUM_FOLDS = 5
NUM_NEIGHBOURS = 20
QUERY_STEP = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the held-out fold, which is excluded from all training."""
    return crc32(col(id_column).cast("string").cast("binary")) % NUM_FOLDS == 0


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    pieces = read_pieces(spark, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"), pieces)
    return counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_prob")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the `labels` table, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out("doc_id")
    )
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the production tokenizer and checksum each chunk's token ids."""
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, path, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each `vec_id` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STEP == 0)
    return find_nearest_neighbours(build_index(embeddings), queries, NUM_NEIGHBOURS)


def _span_report(
    spans_df: DataFrame,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return spans_df.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans, kinds, order), 256).alias("base_sha256"),
        format_spans(col("spans"), kinds, order).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of base rule matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = find_personal_data(docs, fit_personal_data_model())
    kinds = personal_patterns.BASE_KINDS, personal_patterns.KINDS
    return _span_report(spans_df, *kinds, order=("rank", "start"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of base rule matches."""
    spans_df = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _span_report(
        spans_df, secret_scan.BASE_KINDS, secret_scan.KINDS, order=("start", "rank")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, normalise them into `folder`, and list the output records.

    For response records, size and digest are computed from the payload read back. Revisit records
    have no payload, so their size and digest come from the headers.
    """

    def parse_page_id(id_column: str) -> Column:
        return regexp_extract(id_column, f"<{warc.PAGE_URN}(-?[0-9]+)>", 1).try_cast(
            "long"
        )

    pages = read_corpus_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, make_scratch_path(spark, "crawl"))
    splits = warc.normalise_archives(
        archives, folder or make_scratch_path(spark, "archives")
    )
    is_revisit = col("record_type") == "revisit"
    size = when(is_revisit, col("stated_bytes")).otherwise(octet_length("payload"))
    digest = when(is_revisit, substring_index("stated_digest", ":", -1))
    return warc.read_records(splits).select(
        parse_page_id("record_id").alias("page_id"),
        size.alias("payload_bytes"),
        digest.otherwise(sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )
