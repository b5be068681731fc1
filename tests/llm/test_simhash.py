"""Test SimHash fingerprints, edges and connected components against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from panhouse.llm import documents as document_rules
from panhouse.llm.components import connected_components
from panhouse.llm.pigeonring import filter_by_chains, link_fingerprints
from panhouse.llm.queries import read_corpus_table, near_copy_groups
from panhouse.llm.simhash import drop_near_duplicates, find_near_duplicates
from panhouse.session import session_setting
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reference_components(fingerprints, ids, distance=3):
    """Return the minimum ID in each fingerprint's connected component."""
    fingerprints, ids = np.array(
        [value % 2**64 for value in fingerprints], np.uint64
    ), np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    while not np.array_equal(
        min_ids := np.where(adjacency, ids, ids.max()).min(axis=1), ids
    ):
        ids = min_ids
    return ids.tolist()


def generate_clustered_fingerprints(seed):
    """Generate chains of nearby fingerprints, a dense cluster varying in 24 bits, and singletons."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(12)):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    varying_bits = rng.sample(range(64), 24)
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(varying_bits, 6)) for _ in range(400)
    }
    return sorted(value - 2**63 for value in fingerprints)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(3, 4096), (3, 6), (0, 50), (5, 100)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, bucket_limit):
    fingerprints = generate_clustered_fingerprints(distance)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        edges_df = link_fingerprints(fingerprints_df, distance, bucket_limit)
        roots = dict(connected_components(edges_df).collect())
    expected = find_reference_components(fingerprints, fingerprints, distance)
    assert [roots.get(value, value) for value in fingerprints] == expected


def test_chain_filter_prunes_pairs_covered_by_another_rotation():
    chains = np.array([[0xF], [0xFF], [0xFFF], [0xFFFF]], np.uint64).repeat(4, axis=1)
    differences = np.array([0x1110, 0x0030, 0x0310, 0xF000], np.uint64)
    assert filter_by_chains(differences, np.arange(4), chains, 3).tolist() == [0]


def test_finds_path_and_star_components_across_partitions(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1300)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (7, 7), (None, 5)], "a long, b long"
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 1000) for n in (*range(1001, 1300), 2000)
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize("broadcast_documents", [1_000, 0])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_documents):
    monkeypatch.setattr(document_rules, "BROADCAST_DOCUMENTS", broadcast_documents)
    docs = make_edge_case_documents(spark)
    clusters_df = find_near_duplicates(docs)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clusters_df.collect()
    ]
    canonical_ids = {2: 1, 3: 1, 6: 5}
    expected = [
        (i, compute_reference_fingerprint(text), canonical_ids.get(i, i))
        for i, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    deduped_df = drop_near_duplicates(docs, clusters_df)
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] not in canonical_ids}
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_drops_near_duplicate_and_keeps_distinct_documents(spark):
    docs = make_documents(
        spark,
        [
            generate_text(3000, 1),
            generate_text(3000, 2),
            generate_text(3000, 1) + " PS",
        ],
    )
    deduped_df = drop_near_duplicates(docs, find_near_duplicates(docs))
    assert [row.doc_id for row in deduped_df.collect()] == [0, 1]


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert drop_near_duplicates(docs, find_near_duplicates(docs)).isEmpty()


def test_query_matches_brute_force(spark, season_dir):
    docs = read_corpus_table(spark, season_dir, "documents").orderBy("doc_id").collect()
    ids = [doc.doc_id for doc in docs]
    fingerprints = [compute_reference_fingerprint(doc.text) for doc in docs]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        find_reference_components(fingerprints, ids),
        strict=True,
    )
    assert sorted(near_copy_groups(spark, season_dir).collect()) == list(expected)
