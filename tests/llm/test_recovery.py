"""Test that operators that materialize intermediate results recover if each read task fails once."""

import pytest
from pyspark import TaskContext

from panhouse.llm import warc
from panhouse.llm.queries import packed_pieces
from panhouse.llm.simhash import find_near_duplicates
from panhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import make_documents, generate_text


def archived(docs, folder):
    pages = docs.selectExpr("doc_id AS page_id", "'http://a/' AS url", "text AS html")
    archives = warc.write_archives(pages, f"{folder}/whole", archive_bytes=1)
    return warc.read_records(warc.normalise_archives(archives, f"{folder}/members"))


def scored(docs, _):
    labels = docs.selectExpr("doc_id", "int(doc_id % 30 < 3) AS toxic")
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).selectExpr(
        "round(score, 9)"
    )


@pytest.mark.parametrize(
    "job",
    [
        archived,
        scored,
        lambda docs, _: packed_pieces(docs),
        lambda docs, _: find_near_duplicates(docs),
    ],
    ids=["archives", "toxicity", "packing", "near copies"],
)
def test_task_retries_do_not_change_results(spark, tmp_path, job):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs = make_documents(spark, [generate_text(60, i % 30) for i in range(90)])
    flaky_docs = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    actual, expected = (job(df, tmp_path).collect() for df in (flaky_docs, docs))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
