"""From raw documents to packed training sequences, in five stages.

    documents -> toxicity filtering -> deduplication -> decontamination -> PII redaction -> packing

Each stage reads the previous stage's output and writes its own result as Parquet. All stages except
the last preserve the document schema.

    python corpus_pipeline.py DATA_DIR OUTPUT [--local-cores N]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from panhouse.llm.decontamination import drop_contaminated, find_contamination
from panhouse.llm.personal_data import fit_personal_data_model, redact_personal_data
from panhouse.llm.queries import read_corpus_table, packed_pieces, toxicity_model
from panhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from panhouse.llm.toxicity import drop_toxic
from panhouse.session import create_session
from panhouse.sources.scratch import make_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the data directory's labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, find_near_duplicates(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return redact_personal_data(docs, fit_personal_data_model())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents' token ids as chunks packed into 4096-token sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory's documents and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = make_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args()
    spark = create_session("corpus pipeline", args.local_cores)
    run_pipeline(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
