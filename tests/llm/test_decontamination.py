"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from panhouse.llm.decontamination import (
    remove_matched_spans,
    drop_contaminated,
    find_contamination,
)
from panhouse.llm.queries import benchmark_overlap, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def build_reference_search(items, ngram_size=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))

    def search(text):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        return len(words), len(hit_positions), sorted(map(str, matched_ids))

    return search


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 3_000])
def test_matches_reference_on_random_overlapping_texts(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_random_text(max_words):
        words = rng.choices(
            ["a", "B", "c-", "É", "é", "d😀"], k=rng.randint(2, max_words)
        )
        return " ".join(words)

    items = [
        *((item_id, generate_random_text(7)) for item_id in range(25)),
        (None, "a a"),
        (30, None),
        (31, "?!"),
    ]
    texts = [generate_random_text(40) for _ in range(200)]
    findings = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items * 2),
        4,
        broadcast_bytes=broadcast_bytes,
    )
    actual = findings.orderBy("doc_id").select("n_words", "n_hit", "items").collect()
    assert actual == list(map(build_reference_search(items, 4), texts))


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = make_documents(
        spark, ["x " * 38 + "Two, words", "x " * 39 + "two words", "two x words"]
    )
    findings = find_contamination(docs, make_benchmark(spark, [(1, "two words")]))
    assert [row.doc_id for row in drop_contaminated(docs, findings).collect()] == [1, 2]


def test_span_removal_preserves_unmatched_text(spark):
    texts = ['"Keep; ONE two-three, four!" Keep.', "no hit", None]
    docs = make_documents(spark, texts).selectExpr("*", "99L AS n_chars")
    findings = find_contamination(
        docs, make_benchmark(spark, [(1, "one two three four")]), 3
    )
    assert sorted(remove_matched_spans(docs, findings).collect()) == [
        (0, '"Keep; Keep.', 12),
        (1, "no hit", 99),
        (2, None, 99),
    ]


def test_handles_edge_case_rows(spark):
    items = [
        (1, generate_text(30, 7)),
        (2, generate_text(30, 9)),
        (3, EDGE_CASE_ROWS[3][1][-300:]),
    ]
    docs = make_edge_case_documents(spark)
    search = build_reference_search(items)
    findings = find_contamination(
        docs, with_conflicting_columns(make_benchmark(spark, items))
    )
    actual = findings.select("doc_id", "n_words", "n_hit").collect()
    expected = [(doc_id, *search(text)[:2]) for doc_id, text in set(EDGE_CASE_ROWS)]
    assert Counter(map(tuple, actual)) == Counter(expected)
    clean_docs = drop_contaminated(docs, findings)
    assert (
        clean_docs.columns
        == remove_matched_spans(docs, findings).columns
        == docs.columns
    )
    assert [tuple(row[:2]) for row in clean_docs.collect()] == [
        *EDGE_CASE_ROWS[:6],
        EDGE_CASE_ROWS[8],
        EDGE_CASE_ROWS[10],
    ]


def test_handles_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    (row,) = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_query_matches_reference_and_uses_no_python_udfs(spark, season_dir):
    search = build_reference_search(
        read_corpus_table(spark, season_dir, "benchmark").collect()
    )
    expected = []
    for doc in read_corpus_table(spark, season_dir, "documents").collect():
        n_words, n_hit, item_ids = search(doc.text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc.doc_id,
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    overlap = benchmark_overlap(spark, season_dir)
    assert sorted(overlap.collect()) == sorted(expected)
    plan = overlap._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search("Python|Pandas|Arrow", plan)
