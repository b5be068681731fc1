"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenizes each partition and stores every document's offset within it. Prefix sums
over the partition totals convert those to offsets in the global token stream. The second pass
splits that stream at every multiple of the sequence length and records the boundaries. Neither pass
shuffles tokens, and only the final sequence can need padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from panhouse.llm.batches import map_batches, slice_by_bytes
from panhouse.llm.documents import text_or_empty
from panhouse.llm.vocabularies import read_tokenizer_file
from panhouse.llm.word_encoder import WordEncoder
from panhouse.operators.lookups import join_lookup
from panhouse.sources.scratch import materialize, materialize_with_metrics

SEQUENCE_LENGTH = 4096

# Token IDs are stored in binary as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


def _tokenize_partitions(
    docs: DataFrame, tokenizer_path: str, eos_id: int
) -> DataFrame:
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_tokenizer_file(spark, tokenizer_path)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            encoder = encoder or WordEncoder(broadcast_tokenizer.value)
            row_offset = 0
            for texts in slice_by_bytes(batch["text"]):
                bounds, ids = encoder.encode(texts)
                ids = np.insert(ids, bounds[1:], eos_id).astype(ID_TYPE, copy=False)
                bounds = bounds + np.arange(len(bounds))
                buffers = map(
                    pa.py_buffer, ((bounds * ID_TYPE.itemsize).astype(np.int32), ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                        "part": np.full(len(texts), partition_id),
                        "part_offset": token_offset + bounds[:-1],
                        "doc_tokens": np.diff(bounds),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(texts), [None, *buffers]
                        ),
                    }
                )
                row_offset = row_offset + len(texts)
                token_offset = token_offset + bounds[-1]
        del encoder
        pa.default_memory_pool().release_unused()

    input_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, part long, part_offset long, doc_tokens long, ids binary"
    return map_batches(input_df, tokenize, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    A document is its token IDs followed by `eos_id`, `doc_tokens` in total. A chunk holds `length`
    of them from `start` in the binary column `ids`, at position `offset` in sequence `sequence_id`.

    Null or empty text gives only the EOS token, and long text spans as many sequences as needed.
    Every row is packed in read order, including duplicates and rows with a null `doc_id`.
    Other columns are ignored, and empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    # Materialize offsets with their tokens so a task retry cannot shift other partitions' offsets.
    tokens = materialize(_tokenize_partitions(docs, tokenizer_path, eos_id))
    # This unpartitioned window processes only one row per first-pass task.
    running_total = F.sum("total").over(Window.orderBy("part"))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_starts, metrics = materialize_with_metrics(
        totals.select("part", (running_total - col("total")).alias("part_start")),
        parts=count("*"),
    )
    with_offsets = join_lookup(
        tokens, partition_starts, ["part"], "part_offset", size=metrics.parts
    ).withColumn("begin", col("part_start") + col("part_offset"))

    doc_start = col("begin")
    doc_end = col("begin") + col("doc_tokens")
    sequence_id_bounds = [
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    ]
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest(doc_start, sequence_start)
    chunk_end = least(doc_end, sequence_start + sequence_length)
    start = chunk_start - doc_start
    length = chunk_end - chunk_start
    id_size = ID_TYPE.itemsize
    ids = substring(
        "ids", (start * id_size + 1).cast("int"), (length * id_size).cast("int")
    )
    return with_offsets.withColumn(
        "sequence_id", explode(sequence(*sequence_id_bounds))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its `ids`, `n_tokens` before padding, and `boundaries`.

    A short sequence is padded to the full length, unless its own length is a power of two. No
    group holds more than one sequence's tokens.
    """
    boundary_cols = ("offset", "doc_id", "start", "length")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*boundary_cols, "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = repeat(
        lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        concat(token_ids, unhex(padding)).alias("ids"),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("boundaries"),
    )
