"""Detect and redact personal data (PII) with boosted trees over candidate spans.

High-recall patterns generate overlapping candidate spans. Boosted trees score each candidate on its
format and context, the scores are calibrated on held-out examples, and a per-kind threshold selects
the spans to redact. Matches of the four base rules are always included. Scoring needs no shuffle.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, xxhash64

from panhouse.llm.batches import find_matching_texts, with_text_columns
from panhouse.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    fit_platt_scale,
    logistic,
)
from panhouse.llm.documents import temp_column_name, with_text
from panhouse.llm.personal_examples import generate_synthetic_examples
from panhouse.llm.personal_patterns import (
    KINDS,
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
    features,
)
from panhouse.llm.spans import SPANS_TYPE, Span, mask_spans, spans_to_arrow

MAX_EXAMPLES = 8_000
TARGET_PRECISION = 0.98

# Common words in the corpus languages, used as filler around synthetic values.
_FILLER_WORDS = (
    "the and with from about number please today is was for on me you our house garden morning "
    "der die und nicht nummer haus les dans pour numéro maison los para con número casa"
)
_CANDIDATE_BATCH_SIZE = 20_000

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class PersonalDataModel:
    """Candidate span classifier: boosted trees, Platt scaling parameters and per-kind thresholds."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def chances(self, feature_rows: Sequence[Sequence[float]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is personal data."""
        return logistic(
            self.slope * self.trees.margins(np.array(feature_rows, float)) + self.offset
        )

    def find(self, texts: pa.StringArray) -> list[list[Span]]:
        """Return the personal data spans detected in each text."""
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        candidates = []
        for text_idx, start, line in _find_candidate_lines(texts):
            spans_by_text[text_idx] += [
                _shift_span(span, start) for span in find_base_spans(line)
            ]
            candidates += [
                (text_idx, start, line, span) for span in find_candidate_spans(line)
            ]
        accepted: dict[int, list[Span]] = {}
        for batch_start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _CANDIDATE_BATCH_SIZE]
            probs = self.chances([features(line, span) for _, _, line, span in batch])
            for (text_idx, start, _, span), prob in zip(
                batch, probs.tolist(), strict=True
            ):
                if prob >= self.thresholds[span.kind]:
                    scored_span = _shift_span(span, start)._replace(confidence=prob)
                    accepted.setdefault(text_idx, []).append(scored_span)
        for text_idx, spans in accepted.items():
            spans_by_text[text_idx] += _select_uncovered_spans(
                spans, spans_by_text[text_idx]
            )
        return spans_by_text


def _find_candidate_lines(texts: pa.StringArray) -> Iterator[tuple[int, int, str]]:
    """Yield (text index, offset, line) for lines matching the prefilter. Spans never cross lines."""
    lines = pc.split_pattern(texts, "\n")
    first_line_indices = lines.offsets.to_pylist()
    line_starts = np.append(0, np.cumsum(pc.utf8_length(lines.values).to_numpy() + 1))
    for line_idx, line in find_matching_texts(lines.values, PREFILTER_PATTERN):
        text_idx = bisect_right(first_line_indices, line_idx) - 1
        yield text_idx, int(
            line_starts[line_idx] - line_starts[first_line_indices[text_idx]]
        ), line


def _shift_span(span: Span, offset: int) -> Span:
    return span._replace(start=span.start + offset, end=span.end + offset)


def _select_uncovered_spans(accepted: list[Span], base_spans: list[Span]) -> list[Span]:
    """Select accepted spans by descending confidence, skipping any that are fully covered."""
    covered = np.zeros(max(span.end for span in accepted), bool)
    for span in base_spans:
        covered[span.start : span.end] = True
    selected = []
    for span in sorted(
        accepted, key=lambda span: (-span.confidence, span.start - span.end)
    ):
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            selected.append(span)
    return selected


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    """Return the lowest threshold from 0.5 up that meets the target precision, capped at 0.95."""
    for threshold in np.arange(0.5, 0.95, 0.05):
        selected_labels = labels[probs >= threshold]
        if selected_labels.sum() >= target_precision * len(selected_labels):
            return float(threshold)
    return 0.95


def _fit(examples: Iterable[Example], target_precision: float) -> PersonalDataModel:
    def matches_annotation(span: Span, gold_spans: Sequence[Span]) -> bool:
        return any(
            gold.kind == span.kind
            and 2 * (min(gold.end, span.end) - max(gold.start, span.start))
            > gold.end - gold.start
            for gold in gold_spans
        )

    samples = [
        (
            features(text, span),
            matches_annotation(span, gold_spans),
            span.kind,
            example_idx % 4 == 0,
        )
        for example_idx, (text, gold_spans) in enumerate(examples)
        for span in find_candidate_spans(text)
    ]
    if all(is_held_out for *_, is_held_out in samples):
        raise ValueError("the examples hold too few candidates to learn from")
    feature_rows, labels, kinds, held_out = map(np.array, zip(*samples, strict=True))
    trees = fit_boosted_trees(feature_rows[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(feature_rows[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, offset = fit_platt_scale(margins, labels)
    probs = logistic(slope * margins + offset)
    thresholds = {
        kind: _select_threshold(
            probs[kinds == kind], labels[kinds == kind], target_precision
        )
        for kind in KINDS
    }
    return PersonalDataModel(trees, slope, offset, thresholds)


def fit_personal_data_model(
    annotated_df: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    target_precision: float = TARGET_PRECISION,
) -> PersonalDataModel:
    """Fit the model on up to `max_examples` passages, holding out a quarter for calibration.

    `annotated_df` has a `text` column and a `spans` column of (kind, start, end); null `spans` are
    treated as empty. If it is omitted, synthetic examples are used. Each kind's threshold is tuned
    for `target_precision` on the held-out set.
    """
    if annotated_df is None:
        return _fit(
            generate_synthetic_examples(_FILLER_WORDS.split(), max_examples),
            target_precision,
        )
    examples_df = annotated_df.select("text", "spans").filter(isnotnull("text"))
    rows = examples_df.orderBy(xxhash64("text")).limit(max_examples).collect()
    return _fit(((row.text, row.spans or []) for row in rows), target_precision)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add a `spans` column with the personal data detected in the full text, ordered by position.

    Base rule matches have `is_base` set. An accepted candidate is added unless higher-confidence
    spans already cover it; ties go to the longer span. Null and empty texts have no spans. All rows
    are preserved, including duplicates and null `doc_id`s, and empty input returns an empty result.
    """
    return with_text_columns(
        docs, lambda texts: [spans_to_arrow(model.find(texts))], f"spans {SPANS_TYPE}"
    )


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each span detected by `find_personal_data` with its kind, preserving all rows.

    Texts without spans, including nulls, are unchanged and are not serialised back from Python.
    """

    def redact(texts: pa.StringArray) -> list[pa.Array]:
        pairs = zip(texts, model.find(texts), strict=True)
        redacted_texts = [
            mask_spans(text.as_py(), spans) if spans else None for text, spans in pairs
        ]
        return [pa.array(redacted_texts, pa.string())]

    temp_column = temp_column_name("redacted")
    redacted_df = with_text_columns(docs, redact, f"{temp_column} string")
    return with_text(redacted_df, coalesce(temp_column, "text")).drop(temp_column)
