"""Test deobfuscation and toxicity scoring on held-out documents. Insults are synthetic test data."""

import itertools
import random
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from panhouse.llm import toxicity
from panhouse.llm.deobfuscation import (
    decode,
    fit_character_model,
    build_lattice,
    restore_texts,
)
from panhouse.llm.queries import read_corpus_table, is_held_out, toxicity_scores
from panhouse.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from panhouse.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "I D I O T": "idiot",
    "i.d.1.o.t": "idiot",
    "idiooooot": "idiot",
    "stuupiid": "stupid",
    "iddiot": "idiot",
    "morron": "moron",
    "stuppid": "stupid",
    "wortthless": "worthless",
    "loser$$$": "loser$$$",
    "$tup!d": "stupid",
    "st*pid": "stupid",
    "l-o-s-e-r": "loser",
    "10s3r": "loser",
    "w0rthle$$": "worthless",
    "wooorthlessss": "worthless",
    "m000r0n": "moron",
}


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def generate_texts_with_words(words, count):
    rng = random.Random(0)
    return [
        f"{generate_text(80, seed)} {rng.choice(words)} {generate_text(9, -seed)}"
        for seed in range(count)
    ]


def generate_random_words(count, rng):
    return ["".join(rng.sample(ascii_lowercase, 8)) for _ in range(count)]


def train_model(spark, toxic_texts, benign_texts=(), **options):
    texts = [
        *toxic_texts,
        *benign_texts,
        *(generate_text(90, seed) for seed in range(150, 900)),
    ]
    labels = ((doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts)))
    return fit_toxicity_model(
        make_documents(spark, texts), make_labels(spark, labels), **options
    )


def collect_non_toxic_texts(spark, model, texts):
    return [
        row.text for row in drop_toxic(make_documents(spark, texts), model).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, generate_texts_with_words(INSULTS, 150))


@pytest.mark.parametrize(("written", "meant"), OBFUSCATED_INSULTS.items())
def test_restores_obfuscated_words(model, written, meant):
    restored = restore_texts(pa.array([f"Fine.\nYou {written}, go"]), model.characters)
    assert restored.to_pylist() == [f"fine.\nyou {meant}, go"]


def test_restores_insults_with_any_doubled_letter(model):
    corrections = {
        word[: i + 1] + word[i:]: word for word in INSULTS for i in range(len(word))
    }
    assert restore_texts(
        pa.array(list(corrections)), model.characters
    ).to_pylist() == list(corrections.values())


def test_plain_text_is_only_lowercased(model):
    plain = "Well!! Room 101 costs 3.50, see page 1 2 3 or A to B.\n"
    assert restore_texts(pa.array([plain, ""]), model.characters).to_pylist() == [
        plain.lower(),
        "",
    ]


@pytest.mark.parametrize("written", ["1d10t", "l 0 s 3 r", "m000ron", "st*p1d!"])
def test_viterbi_finds_minimum_cost_path(model, written):
    def path_cost(path):
        history = (0,)
        total = sum(edit_cost for _, edit_cost in path)
        for letter in "".join(replacement for replacement, _ in path) + " ":
            history, surprisal = model.characters.step(
                history, ascii_lowercase.find(letter) + 1
            )
            total += surprisal
        return total

    best_path = min(itertools.product(*build_lattice(written)), key=path_cost)
    assert decode(written, model.characters) == "".join(
        replacement for replacement, _ in best_path
    )


def test_character_model_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [generate_text(50, seed) for seed in range(20)])
    coalesced = fit_character_model(docs.coalesce(1))
    repartitioned = fit_character_model(docs.repartition(7))
    assert all(map(np.array_equal, coalesced.costs, repartitioned.costs))


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    clean = generate_text(20_000, 1234)
    docs = make_documents(
        spark, [clean, *(f"{clean} thed “{insult}”" for insult in OBFUSCATED_INSULTS)]
    )
    assert [row.doc_id for row in drop_toxic(docs, model).collect()] == [0]


def test_flags_unseen_insult_variants_but_not_similar_benign_words(spark):
    benign_words = ["worth", "worthy", "worthwhile", "sculpt"]
    toxic_texts = generate_texts_with_words(
        ["worthless", "worthlessly", "scum", "scummy"], 100
    )
    model = train_model(
        spark, toxic_texts, generate_texts_with_words(benign_words, 150)
    )
    assert (
        collect_non_toxic_texts(
            spark, model, ["worthlessness", "scumbag", *benign_words]
        )
        == benign_words
    )


def test_unseen_words_sharing_an_insult_prefix_are_not_flagged(spark, model):
    benign_words = ["Wort", "idiom", "Morocco", "lose"]
    assert collect_non_toxic_texts(spark, model, benign_words) == benign_words


def test_duplicated_example_does_not_dominate_training(spark):
    rng = random.Random(1)
    filler = " ".join("".join(rng.sample(ascii_lowercase, 6)) for _ in range(300))
    model = train_model(
        spark, [*generate_texts_with_words(INSULTS, 150), *[f"{filler} idiot"] * 450]
    )
    assert len(model.terms) <= 200
    assert collect_non_toxic_texts(spark, model, [*INSULTS, filler]) == [filler]


@pytest.mark.parametrize("edits", [1, 40])
def test_near_duplicates_of_long_toxic_text_count_once(spark, edits):
    # Randomly edited copies of one synthetic toxic text make up a third of the labelled rows.
    rng = random.Random(2)
    filler = generate_random_words(2_000, rng)
    copies = []
    for _ in range(450):
        replacements = dict(
            zip(
                rng.sample(range(2_000), edits),
                generate_random_words(edits, rng),
                strict=True,
            )
        )
        copies.append(
            " ".join(
                replacements.get(*indexed_word)
                for indexed_word in enumerate([*filler, "idiot"])
            )
        )
    model = train_model(spark, [*generate_texts_with_words(INSULTS, 150), *copies])
    assert collect_non_toxic_texts(
        spark, model, [*INSULTS, copies[0], " ".join(filler)]
    ) == [" ".join(filler)]
    assert set(filler).isdisjoint(model.terms.to_pylist())


def test_model_includes_all_discriminative_terms(spark):
    # Each synthetic word appears in three independently shuffled toxic texts.
    rng = random.Random(3)
    words = generate_random_words(6_000, rng)
    toxic_texts = [" ".join(rng.sample(words, len(words))) for _ in range(3)]
    model = train_model(spark, [*generate_texts_with_words(INSULTS, 150), *toxic_texts])
    assert {*words, *INSULTS} <= set(model.terms.to_pylist())


def test_near_duplicates_retain_distinct_terms_and_labels(spark):
    base_texts = [generate_text(200, seed) for seed in range(1_000, 1_005)]
    model = train_model(
        spark,
        [f"{text} {insult}" for text in base_texts for insult in INSULTS],
        base_texts,
    )
    assert set(INSULTS) <= set(model.terms.to_pylist())
    assert collect_non_toxic_texts(spark, model, base_texts) == base_texts


def test_preprocessing_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(toxicity, "materialize", explain_and_materialize)
    model = train_model(spark, generate_texts_with_words(INSULTS, 150))
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert collect_non_toxic_texts(spark, model, ["1d10t", "fine"]) == ["fine"]


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and 0 <= scores[0] == scores[1] == min(
        scores
    )
    assert drop_toxic(docs, model).collect() == docs.collect()
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, None), (None, 1), (2, 0), (7, 0), (7, 0)]])
def test_flags_nothing_without_positive_examples(spark, marks):
    docs = make_edge_case_documents(spark)
    model = fit_toxicity_model(
        docs, with_conflicting_columns(make_labels(spark, marks))
    )
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_ROWS)


def test_query_is_accurate_on_held_out_documents(spark, season_dir):
    # Use the largest dataset, since the others hold out only a few toxic documents.
    data_dir = str(Path(season_dir).with_name("sf0.1"))
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    predictions = held_out_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in predictions if row.toxic]) >= 0.85
    assert np.mean([row.predicted for row in predictions if not row.toxic]) <= 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, season_dir, tmp_path):
    labels_df = read_corpus_table(spark, season_dir, "labels")
    scores_df = toxicity_scores(spark, season_dir)
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + is_held_out("doc_id").cast("int")) % 2
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, season_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )
