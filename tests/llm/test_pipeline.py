"""End-to-end tests for the corpus pipeline, on documents seeded with synthetic test cases."""

from itertools import islice, product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from panhouse.llm.queries import read_corpus_table
from panhouse.sources.scratch import materialize
from tests.llm.corpus import make_documents, make_edge_case_documents


def generate_neutral_text(num_words, seed):
    suffixes = islice(
        product(ascii_lowercase[seed], ascii_lowercase, ascii_lowercase), num_words
    )
    return " ".join("wort" + "".join(suffix) for suffix in suffixes)


def stage_outputs(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, docs, data_dir))
        assert name == "packing" or results[name].dtypes == docs.dtypes
        docs = results[name]
    return results


def test_each_stage_removes_only_targeted_content(spark, season_dir):
    benchmark_text = read_corpus_table(spark, season_dir, "benchmark").first().text
    texts = [
        generate_neutral_text(600, 0),
        generate_neutral_text(50, 1) + " you w0rthless 1d10t",
        generate_neutral_text(600, 0).upper(),
        f"{generate_neutral_text(50, 2)} {benchmark_text}",
        generate_neutral_text(50, 3) + " nobody@example.org",
    ]
    results = stage_outputs(spark, make_documents(spark, texts), season_dir)
    doc_ids_by_stage = {
        name: sorted({row.doc_id for row in df.collect()})
        for name, df in results.items()
    }
    assert doc_ids_by_stage == {
        "toxicity": [0, 2, 3, 4],
        "near_copies": [0, 3, 4],
        "decontamination": [0, 4],
        "personal_data": [0, 4],
        "packing": [0, 4],
    }
    expected = [(0, texts[0]), (4, generate_neutral_text(50, 3) + " [EMAIL]")]
    assert sorted(results["personal_data"].collect()) == expected


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_rows(spark, season_dir, is_empty):
    docs = make_edge_case_documents(spark).filter(lit(not is_empty))
    pieces = stage_outputs(spark, docs, season_dir)["packing"]
    packed_doc_ids = {row.doc_id for row in pieces.collect()} - {4}
    assert packed_doc_ids == (set() if is_empty else {1, 5, 7, None, -(2**63)})


def test_all_stages_handle_invalid_utf8(spark, season_dir):
    # Synthetic test data with deliberately invalid UTF-8 bytes.
    docs = spark.sql("SELECT 1L AS doc_id, 'a@b.co ' || string(X'FF61C3') AS text")
    redacted = stage_outputs(spark, docs, season_dir)["personal_data"]
    assert redacted.collect() == [(1, "[EMAIL] \ufffda\ufffd")]


def test_pipeline_fills_every_sequence_except_the_last(spark, season_dir):
    pieces = corpus_pipeline.run_pipeline(spark, season_dir)
    sizes = pieces.groupBy("sequence_id").sum("length").orderBy("sequence_id").collect()
    assert {size for _, size in sizes[:-1]} == {4096}
    retained_count = pieces.select("doc_id").distinct().count()
    assert (
        0.7
        < retained_count / read_corpus_table(spark, season_dir, "documents").count()
        < 0.9
    )
