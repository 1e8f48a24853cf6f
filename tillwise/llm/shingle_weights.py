"""Compute TF-IDF weights for word shingles using exact corpus-wide document frequencies.

Texts are processed in blocks. Each block's partial document frequencies are shuffled into buckets
by shingle hash and summed, and totals are returned only for shingles found in multiple texts. A
shingle present in every text therefore costs one entry per block, and most need no response.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.llm.batches import (
    OutputSchema,
    from_lists,
    run_bounds,
    slice_column,
    to_lists,
)
from tillwise.llm.hashing import ngram_hashes, word_hashes
from tillwise.sizing import get_partition_count

BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 4 << 20

_COUNTS_SCHEMA = "shingles array<bigint>, texts array<bigint>"


def assign_blocks(docs: DataFrame) -> DataFrame:
    """Add a ``block`` id that groups consecutive rows. Materialize the result before using it."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slice_column(batch["text"], BLOCK_BYTES):
                rows = batch[row_slice]
                yield rows.append_column("block", pa.repeat(next(block_ids), len(rows)))

    return docs.mapInArrow(
        add_block_ids, StructType([*docs.schema, StructField("block", LongType())])
    )


def shared_shingles(
    blocks: DataFrame, shingle_size: int, num_buckets: int
) -> DataFrame:
    """List each ``block``'s ``shingles`` with their document frequency (``texts``), if above 1."""
    partial_schema = OutputSchema(f"bucket int, block bigint, {_COUNTS_SCHEMA}")
    output_schema = OutputSchema(f"block bigint, {_COUNTS_SCHEMA}")

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(run_bounds(batch["block"].to_numpy()).tolist()):
                doc_shingles = [
                    hashes
                    for hashes, _ in shingle_counts(
                        batch["text"][start:end], shingle_size
                    )
                ]
                shingles, doc_freqs = np.unique(
                    np.concatenate(doc_shingles), return_counts=True
                )
                bucket_ids = (shingles >> 32) * num_buckets >> 32
                offsets = run_bounds(bucket_ids)
                block_ids = pa.repeat(batch["block"][start], len(offsets) - 1)
                list_cols = to_lists(shingles, offsets), to_lists(doc_freqs, offsets)
                yield partial_schema.batch(
                    bucket_ids[offsets[:-1]], block_ids, *list_cols
                )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        shingles, offsets = from_lists(partial_counts["shingles"])
        _, inverse = np.unique(shingles, return_inverse=True)
        doc_freqs = np.bincount(inverse, from_lists(partial_counts["texts"])[0]).astype(
            np.int64
        )[inverse]
        is_shared = doc_freqs > 1
        block_ids = np.repeat(partial_counts["block"].to_numpy(), np.diff(offsets))[
            is_shared
        ]
        offsets = run_bounds(block_ids)
        list_cols = to_lists(shingles[is_shared], offsets), to_lists(
            doc_freqs[is_shared], offsets
        )
        return output_schema.table(block_ids[offsets[:-1]], *list_cols)

    partial_counts = blocks.select("block", "text").mapInArrow(
        count_per_block, partial_schema.struct
    )
    partitioned_df = partial_counts.repartitionById(
        get_partition_count(blocks), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(
        merge_counts, output_schema.struct
    )


def compute_tf_idf(
    texts: pa.Array, shared_counts: pa.Table, shingle_size: int, corpus_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (sorted shingles, TF, IDF, shared-shingle mask) for each text in a block.

    TF is 1 + ln(count), and IDF is 1 + ln((1 + corpus size) / (1 + document frequency)).
    """
    vocabulary, first_indices = np.unique(
        from_lists(shared_counts["shingles"])[0], return_index=True
    )
    vocab_doc_freqs = np.append(from_lists(shared_counts["texts"])[0][first_indices], 1)
    vocabulary = np.append(vocabulary, np.iinfo(np.int64).max)
    for shingles, term_counts in shingle_counts(texts, shingle_size):
        indices = np.searchsorted(vocabulary, shingles)
        doc_freqs = np.where(
            vocabulary[indices] == shingles, vocab_doc_freqs[indices], 1
        )
        idf = 1 + np.log((1 + corpus_size) / (1 + doc_freqs))
        yield shingles, 1 + np.log(term_counts), idf, doc_freqs > 1


def shingle_counts(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted distinct shingles of each text and their occurrence counts."""
    for row_slice in slice_column(texts):
        shingles, offsets = ngram_hashes(*word_hashes(texts[row_slice]), shingle_size)
        for doc_shingles in np.split(shingles.view(np.int64), offsets[1:-1]):
            yield np.unique(doc_shingles, return_counts=True)
