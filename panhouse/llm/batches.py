"""Helpers for running Python functions on Arrow text batches in Spark tasks with bounded memory."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from panhouse.llm.documents import temp_column_name, text_or_empty

# Intermediate arrays use roughly ten times as much memory as the input text.
SLICE_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def prepare_workers(spark: SparkSession) -> None:
    """Configure the session to run this package's Python UDFs.

    Limits Arrow batches to one slice unless the batch size is already configured. Also adds the
    repository root to PYTHONPATH so local workers can import the package without installing it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES * 7 // 8)
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of at most `max_bytes`; an oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield texts[start:stop].cast(pa.string())
        start = stop


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Configure the workers for this package and apply `func` with `mapInArrow`."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def with_text_columns(
    docs_df: DataFrame, func: Callable[[pa.StringArray], list[pa.Array]], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each slice of texts.

    Only the text column is sent to Python, with nulls as empty strings. No shuffle is required.
    """
    prepare_workers(docs_df.sparkSession)
    return_type = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_bytes(batch):
                yield pa.StructArray.from_arrays(func(texts), return_type.names)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for filters on its output.
    results = arrow_udf(process_batches, return_type).asNondeterministic()(
        text_or_empty()
    )
    temp_col = temp_column_name("results")
    output_cols = {field: col(temp_col)[field] for field in return_type.names}
    return docs_df.withColumn(temp_col, results).withColumns(output_cols).drop(temp_col)


def find_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (index, text) for each text containing a match of an RE2 pattern, in linear time."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)


def get_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, bytes]:
    """Return the offsets (each text's start, then the final end) and concatenated UTF-8 bytes."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return offsets - offsets[0], (
        data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded to process each distinct word once.

    Text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`. Empty words are dropped.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Self:
        """Tokenize a slice of texts into words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values
        offsets = word_lists.offsets.to_numpy()
        is_empty = np.diff(get_utf8_buffers(words)[0]) == 0
        encoded = words.filter(~is_empty).dictionary_encode()
        offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each text, given one value per distinct word."""
        sums = np.bincount(self.owners(), values[self.codes], len(self.bounds) - 1)
        return sums.astype(values.dtype)
