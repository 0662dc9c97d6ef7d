"""Pack documents into training sequences by power-of-two decomposition.

A document of 4096 + 1024 + 5 tokens becomes sequences of 4096, 1024, 4 and 1 tokens. Sequences of
equal length form a bucket, from which a trainer samples batches with a constant number of tokens.
Sequences never cross document boundaries or need padding. (Pouransari et al., "Dataset
Decomposition", 2024.)
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, spark_partition_id

from tallystar.llm.arrays import CHUNK_BYTES, sizes_to_offsets, chunk_slices
from tallystar.llm.corpus import text_or_empty, configure_arrow_batch_size
from tallystar.llm.tokenizing import create_encoder
from tallystar.operators.ordered import with_running_totals, sort_into_slices
from tallystar.sources.workspace import materialize

MAX_LENGTH = 4096

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, rank long"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `doc_id`, `start`, `length`, `doc_tokens`, `ids`.

    Each text is encoded with the tokenizer at `tokenizer_path` and terminated with `end_id`.
    `start` is the sequence's token offset in the document, and `ids` holds little-endian unsigned
    32-bit integers. Sequence ids are contiguous from 0, ordered by descending length and then by
    input order. Assigning them requires a join with one count per bucket and input partition. Spark
    broadcasts these counts if their size on disk is within the broadcast threshold, and only
    shuffles the token ids otherwise.

    Null or empty text produces one sequence containing only `end_id`. Every row is packed, even
    with a null or duplicate id. Other columns are ignored, and empty input returns no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcasts across tasks, preserving the encoder and its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = create_encoder(tokenizer_bc.value["json"])
        encoder = tokenizer_bc.value["encoder"]
        bucket_counts = {}
        for batch in batches:
            for chunk in chunk_slices(batch["text"], 4 * CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                yield _chunk_documents(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                    bucket_counts,
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sequences = texts.mapInArrow(decompose, _CHUNK_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    return _assign_sequence_ids(materialize(sequences))


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write the result of `pack` as Parquet partitioned by length. `folder` must not exist."""
    sequences.write.partitionBy("length").parquet(folder, compression="zstd")


def split_into_powers_of_two(
    counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each count into powers of two, largest first. Return the source indices and powers."""
    powers = max_length >> np.arange(max_length.bit_length())
    repeats = (counts[:, None] & powers > 0).astype(np.int64)
    repeats[:, 0] = counts // max_length
    source_indices = np.repeat(np.arange(len(counts)), repeats.sum(axis=1))
    return source_indices, np.repeat(np.tile(powers, len(counts)), repeats.ravel())


def _chunk_documents(
    doc_ids: pa.Array,
    ids: np.ndarray,
    token_counts: np.ndarray,
    max_length: int,
    bucket_counts: dict[int, int],
) -> pa.RecordBatch:
    """Split documents into sequences, ranked per bucket by advancing `bucket_counts` in place."""
    doc_indices, lengths = split_into_powers_of_two(token_counts, max_length)
    offsets = sizes_to_offsets(lengths)
    ranks = np.zeros(len(lengths), np.int64)
    for length, count in zip(*np.unique(lengths, return_counts=True)):
        ranks[lengths == length] = bucket_counts.get(length, 0) + np.arange(count)
        bucket_counts[length] = bucket_counts.get(length, 0) + count
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": offsets[:-1] - sizes_to_offsets(token_counts)[doc_indices],
        "length": lengths,
        "doc_tokens": token_counts[doc_indices],
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
            pa.binary()
        ),
        "rank": ranks,
    }
    return pa.record_batch(columns)


def _assign_sequence_ids(sequences: DataFrame) -> DataFrame:
    counts = sort_into_slices(
        sequences.groupBy("length", "part").count(), [desc("length"), "part"]
    )
    end_offsets = with_running_totals(counts, end=col("count"))
    start_offsets = end_offsets.select(
        "length", "part", (col("end") - col("count")).alias("first")
    )
    with_offsets = sequences.join(materialize(start_offsets), ["length", "part"])
    sequence_id = (col("first") + col("rank")).alias("sequence_id")
    return with_offsets.select(
        sequence_id, "doc_id", "start", "length", "doc_tokens", "ids"
    )
