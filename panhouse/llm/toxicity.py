"""Toxicity scoring of deobfuscated text, trained on labelled documents.

A few words make a document toxic regardless of its length, so the model is a noisy-OR: each term
in a text has an independent probability of making it toxic. Terms are words and word stems. Spark
counts them by label to select the predictive ones. Their probabilities are then fitted jointly, so
that a term which only co-occurs with a real insult is explained away.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    log,
    split,
    when,
    xxhash64,
)

from panhouse.llm.batches import (
    TokenizedTexts,
    map_batches,
    slice_by_bytes,
    get_utf8_buffers,
    with_text_columns,
)
from panhouse.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    restore_texts,
)
from panhouse.llm.documents import temp_column_name
from panhouse.llm.resemblance import cluster_near_duplicates, compute_minhash_signatures
from panhouse.operators.lookups import join_lookup
from panhouse.sources.scratch import materialize

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5
# Use several stem lengths, so that the labels determine which prefix groups related words.
STEM_LENGTHS = range(4, 9)
MIN_STEM_VARIANTS = 3

# Minimum log-likelihood ratio, in nats, for a term to be selected.
_MIN_EVIDENCE = 3.5
# Each term is smoothed with a pseudo-count of clean documents, which is reduced once enough toxic
# documents are attributed to the term.
_DOUBT, _SLIGHT_DOUBT, _PROOF = 1.0, 0.01, 2.5
_EM_ITERATIONS = 300

_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def _tokenize(restored: pa.StringArray) -> TokenizedTexts:
    offsets, data = get_utf8_buffers(
        pc.replace_substring_regex(restored, r"[^\x00-\x7F\pL\pM]", " ")
    )
    buffers = map(pa.py_buffer, (offsets, data.translate(_LETTERS_ONLY)))
    return TokenizedTexts.of(
        pa.Array.from_buffers(pa.string(), len(restored), [None, *buffers])
    )


def _extract_stems(words: pa.StringArray, length: int) -> pa.StringArray:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "-", ""
    )
    return pc.if_else(pc.less(pc.utf8_length(words), length), None, stems)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs, excluding those where `right` is negative."""
    width = right.max(initial=0) + 1
    pairs = np.sort((left * width + right)[right >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], width)


def _find_term_occurrences(
    restored: pa.StringArray, terms: pa.StringArray | None = None
) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return the distinct (text, term) index pairs and `terms`, which defaults to all found."""
    words = _tokenize(restored)
    form_arrays = [
        words.distinct,
        *(_extract_stems(words.distinct, length) for length in STEM_LENGTHS),
    ]
    forms = pa.concat_arrays(form_arrays)
    terms = forms.drop_null().unique() if terms is None else terms
    term_ids = (
        pc.index_in(forms, terms).fill_null(-1).to_numpy().reshape(len(form_arrays), -1)
    )
    has_term = (term_ids >= 0).any(axis=0)[words.codes]
    text_ids, codes = _distinct_pairs(words.owners()[has_term], words.codes[has_term])
    return *_distinct_pairs(text_ids, term_ids[:, codes]), terms


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-term probabilities and a leak probability for texts with no terms."""

    characters: CharacterModel
    terms: pa.StringArray
    chances: np.ndarray
    leak: float

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_ids, term_ids, _ = _find_term_occurrences(
            restore_texts(texts, self.characters), self.terms
        )
        return _noisy_or(text_ids, self.chances[term_ids], self.leak, len(texts))


def _noisy_or(
    row_ids: np.ndarray, probs: np.ndarray, leak: float, size: int
) -> np.ndarray:
    return -np.expm1(np.bincount(row_ids, np.log1p(-probs), size) + np.log1p(-leak))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for restored in slice_by_bytes(batch["restored"]):
            _, term_ids, terms = _find_term_occurrences(restored)
            yield pa.record_batch(
                {"term": terms, "texts": np.bincount(term_ids, None, len(terms))}
            )
            pa.default_memory_pool().release_unused()


def _drop_ambiguous_stems(terms: list[str]) -> list[str]:
    """Drop minimum-length stems that may only be the prefix of a single insult.

    Such a stem is kept if it is a predictive word itself, or if at least `MIN_STEM_VARIANTS`
    predictive stems extend it by one character.
    """
    min_length, term_set = STEM_LENGTHS[0], set(terms)
    stems = [term[:-1] for term in terms if term.endswith("-")]
    variant_counts = Counter(stem[:-1] for stem in stems)
    short_stems = (
        stem for stem in stems if len(stem) == min_length and stem not in term_set
    )
    ambiguous = {
        f"{stem}-" for stem in short_stems if variant_counts[stem] < MIN_STEM_VARIANTS
    }
    return [term for term in terms if term not in ambiguous]


def _select_predictive_terms(examples: DataFrame, toxic_rate: float) -> pa.StringArray:
    """Select terms that occur mostly in toxic texts and pass a log-likelihood ratio test."""

    def count_texts_per_term(label: int) -> DataFrame:
        texts = examples.filter(col("toxic") == label).select("restored")
        term_counts = map_batches(texts, _count_terms, "term string, texts long")
        return term_counts.withColumn("toxic", col("texts") * label)

    def log_likelihood_ratio(count: Column, prior: float) -> Column:
        return when(count > 0, count * log(count / col("texts") / prior)).otherwise(0.0)

    toxic = col("toxic")
    clean = col("texts") - col("toxic")
    selected = (
        count_texts_per_term(1)
        .union(count_texts_per_term(0))
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "evidence",
            log_likelihood_ratio(toxic, toxic_rate)
            + log_likelihood_ratio(clean, 1 - toxic_rate),
        )
        .filter((toxic > clean) & (col("evidence") >= _MIN_EVIDENCE))
        .select("term")
        .toArrow()
    )
    return pa.array(
        _drop_ambiguous_stems(sorted(selected["term"].to_pylist())), pa.string()
    )


def _fit_term_probabilities(
    examples: DataFrame, terms: pa.StringArray
) -> tuple[np.ndarray, float]:
    """Fit term and leak probabilities by EM on the label counts of each distinct set of terms."""

    def extract_term_ids(restored: pa.StringArray) -> list[pa.Array]:
        text_ids, term_ids, _ = _find_term_occurrences(restored, terms)
        offsets = np.searchsorted(text_ids, np.arange(len(restored) + 1))
        return [pa.ListArray.from_arrays(offsets, term_ids.astype(np.int32))]

    with_terms = with_text_columns(
        examples.toDF("toxic", "text"), extract_term_ids, "terms array<int>"
    )
    term_sets = with_terms.groupBy("terms").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    term_sets = term_sets.toArrow()
    set_ids = pc.list_parent_indices(term_sets["terms"]).to_numpy()
    term_ids = pc.list_flatten(term_sets["terms"]).to_numpy()
    toxic_counts = term_sets["toxic"].to_numpy()
    text_counts = term_sets["texts"].to_numpy()
    doc_freqs = np.bincount(term_ids, text_counts[set_ids], len(terms))

    def run_em(
        probs: np.ndarray, smoothing: np.ndarray | float
    ) -> tuple[np.ndarray, float]:
        leak = 0.1
        for _ in range(_EM_ITERATIONS):
            weights = toxic_counts / _noisy_or(
                set_ids, probs[term_ids], leak, len(term_sets)
            )
            probs = (
                probs
                * np.bincount(term_ids, weights[set_ids], len(terms))
                / (doc_freqs + smoothing)
            )
            leak = (leak * weights.sum() + _SLIGHT_DOUBT) / (text_counts.sum() + _DOUBT)
        return probs, float(leak)

    probs, _ = run_em(np.full(len(terms), 0.5), _DOUBT)
    # Insults usually co-occur, so full smoothing would underestimate each one's effect on its own.
    is_supported = probs * doc_freqs >= _PROOF
    return run_em(
        np.where(is_supported, 0.95, probs),
        np.where(is_supported, _SLIGHT_DOUBT, _DOUBT),
    )


def _restore_and_minhash(
    labelled: DataFrame, character_model: CharacterModel
) -> DataFrame:
    """Return each example's label, deobfuscated `text` and MinHash signature (`sketch`).

    Both steps share one UDF, because each additional UDF in a task needs another Python worker,
    which holds its memory for as long as the executor has Python work.
    """
    broadcast_model = labelled.sparkSession.sparkContext.broadcast(character_model)

    def prepare_batch(texts: pa.StringArray) -> list[pa.Array]:
        restored = restore_texts(texts, broadcast_model.value)
        return [restored, compute_minhash_signatures(restored)]

    prepared = with_text_columns(labelled, prepare_batch, "text string, sketch binary")
    return prepared.select("toxic", "text", "sketch")


def _merge_near_duplicates(minhashed: DataFrame) -> tuple[DataFrame, float | None]:
    """Return one example per near-duplicate cluster and label, and the fraction that are toxic.

    A merged example has every word of its members, so no term is lost. Other texts are unchanged.
    """
    examples = materialize(minhashed.withColumn("kind", xxhash64("toxic", "sketch")))
    signatures = examples.groupBy("kind", "toxic", "sketch").count().toArrow()
    if not len(signatures):
        return examples.select("toxic", col("text").alias("restored")), None
    groups = (
        2 * cluster_near_duplicates(signatures["sketch"].to_pylist())
        + signatures["toxic"].to_numpy()
    )
    is_duplicate = np.bincount(groups, signatures["count"].to_numpy())[groups] > 1
    duplicates = pa.table(
        {
            "kind": signatures["kind"].to_numpy()[is_duplicate],
            "group": groups[is_duplicate],
        }
    )
    lookup = minhashed.sparkSession.createDataFrame(duplicates)
    grouped = join_lookup(
        examples, lookup, ["kind"], "text", "left", size=len(duplicates)
    )
    merged = materialize(
        grouped.filter(isnotnull("group"))
        .select("toxic", "group", explode(split("text", r"\s+")).alias("word"))
        .distinct()
        .groupBy("toxic", "group")
        .agg(array_join(collect_list("word"), " ").alias("restored"))
        .drop("group")
    )
    singletons = grouped.filter(isnull("group")).select(
        "toxic", col("text").alias("restored")
    )
    return singletons.union(merged), float(np.mean(np.unique(groups) % 2))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on `labels`, which give `toxic` as 0 or 1 for a subset of `doc_id`s.

    The character model is fitted on all documents. The classifier uses at most `max_examples`
    labelled documents, sampled by a hash of their ids, and fits every predictive term. Exact and
    near duplicates count once; otherwise every word of a heavily duplicated toxic text would be
    learnt as toxic.

    Null labels and ids are ignored, and a document with several labels is toxic if any is 1.
    Unless both classes are present, no terms are learnt and every text gets the same score.
    """
    character_model = fit_character_model(docs)
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples, toxic_rate = _merge_near_duplicates(
        _restore_and_minhash(labelled, character_model)
    )
    terms = pa.array([], pa.string())
    if toxic_rate and toxic_rate < 1:
        terms = _select_predictive_terms(examples, toxic_rate)
    return ToxicityModel(
        character_model, terms, *_fit_term_probabilities(examples, terms)
    )


def _with_score(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: [pa.array(broadcast_model.value.score(texts))],
        f"{name} double",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 that depends only on the row's full text.

    Null and empty texts get the minimum score, and identical texts get equal scores. All rows are
    preserved, including duplicates and those with a null `doc_id`. Empty input gives empty output.
    """
    return _with_score(docs, model, "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with all columns unchanged."""
    score_col = temp_column_name("score")
    return (
        _with_score(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )
