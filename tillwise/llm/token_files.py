"""Store a corpus as Huffman-coded token ids in binary shards sorted by ``doc_id``.

Output directory layout (all numbers are little-endian):

- ``code.bin``: one byte per token id giving its code length, derived from corpus-wide frequencies.
- ``tokens-<shard>.huf``: consecutive segments of whole documents. A segment consists of a header
  (``HEADER_FORMAT``), one ``DOCUMENT_DTYPE`` entry per document, a 64-bit bitstream offset per
  block of 256 ids, and the bitstream. Each block can be decoded independently.
- ``segments``: a Parquet index of each segment's file location and global token offset.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    OutputSchema,
    from_lists,
    offsets,
    slice_column,
    sanitize_text,
    to_lists,
)
from tillwise.llm.byte_bpe import TextEncoder
from tillwise.llm.files import Folder
from tillwise.llm.huffman import BLOCK_TOKENS, CanonicalCode, code_lengths
from tillwise.llm.scratch import Scratch
from tillwise.llm.unit_cache import SLICE_BYTES
from tillwise.llm.workers import cache_per_worker
from tillwise.sizing import get_partition_count

CODE_FILE = "code.bin"
MAGIC = b"HUF1"

# Segment header: magic bytes, document count and CRC-32 of the segment body.
HEADER_FORMAT = "<4sII"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def write(
    docs: DataFrame,
    path: str,
    vocabulary_file: str,
    end_id: int = 0,
    max_bits: int = 18,
    num_shards: int | None = None,
) -> None:
    """Tokenize the full texts in ``docs`` (doc_id, text) and write them to a new directory.

    Each row becomes a document terminated by ``end_id``; null or empty text yields only that id.
    Rows with the same ``doc_id`` are ordered by text hash, and null ids sort last. ``num_shards``
    defaults to the number of shuffle partitions. The Huffman code can only be built after all
    texts are tokenized, so raw ids are staged in the shared scratch directory. A retried task
    overwrites the same file.
    """
    spark = docs.sparkSession
    num_shards = num_shards or get_partition_count(docs)
    output_dir = Folder(spark, path, new=True)
    get_encoder = cache_per_worker(
        spark, TextEncoder, Path(vocabulary_file).read_bytes()
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = texts.repartitionByRange(num_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )

    with Scratch(spark) as scratch:
        staging_dir = Folder(spark, f"{scratch.folder}/ids")
        token_counts = scratch.table(
            _tokenize(sorted_docs, staging_dir, get_encoder, end_id)
        )
        totals = token_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
        frequencies = np.bincount(totals["id"].to_numpy(), totals["uses"].to_numpy(), 1)
        lengths = code_lengths(frequencies.astype(np.int64), max_bits)
        with output_dir.create(CODE_FILE) as stream:
            stream.write(lengths.tobytes())

        shard_sizes = token_counts.groupBy("shard").agg(F.sum("uses").alias("n_tokens"))
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        shard_offsets = shard_sizes.select("shard", start.alias("start")).repartition(
            num_shards
        )
        _compress(shard_offsets, staging_dir, output_dir, lengths).write.parquet(
            f"{path}/segments"
        )


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a token directory into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's global token offset. The checksum covers the decoded ids as
    little-endian 32-bit integers. A corrupt segment raises an error.
    """
    folder = Folder(spark, path)
    lengths = np.frombuffer(folder.read(CODE_FILE), np.uint8)
    columns = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    schema = OutputSchema(f"{columns}, ids array<int>" if with_ids else columns)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(lengths)
        for location, segment in chain.from_iterable(map(folder.read_ranges, batches)):
            doc_ids, ids, bounds = _unpack(code, segment)
            checksums = [
                zlib.crc32(tokens)
                for tokens in np.split(ids.astype("<u4"), bounds[1:-1])
            ]
            arrays = [
                doc_ids,
                location["start"] + bounds[:-1],
                np.diff(bounds),
                checksums,
            ]
            yield (
                schema.batch(*arrays, to_lists(ids, bounds))
                if with_ids
                else schema.batch(*arrays)
            )

    segments = spark.read.parquet(f"{path}/segments")
    partitioned = segments.repartitionByRange(get_partition_count(segments), "start")
    return partitioned.sortWithinPartitions("start").mapInArrow(
        read_segments, schema.struct
    )


def _tokenize(
    sorted_docs: DataFrame,
    staging_dir: Folder,
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
) -> DataFrame:
    """Stage each partition's token ids as an Arrow stream and return per-shard token counts."""
    staging_schema = OutputSchema("doc_id bigint, ids array<int>")
    counts_schema = OutputSchema("shard int, id int, uses bigint")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        counts = np.zeros(0, np.int64)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with (
            staging_dir.create(str(shard)) as stream,
            pa.ipc.new_stream(stream, staging_schema.arrow, options=options) as writer,
        ):
            for batch in batches:
                for chunk in slice_column(batch["text"], SLICE_BYTES):
                    ids, bounds = get_encoder().encode(batch["text"][chunk], end_id)
                    writer.write(
                        staging_schema.batch(
                            batch["doc_id"][chunk], to_lists(ids, bounds)
                        )
                    )
                    previous_counts, counts = counts, np.bincount(
                        ids, minlength=len(counts)
                    )
                    counts[: len(previous_counts)] += previous_counts
        seen_ids = np.flatnonzero(counts)
        yield counts_schema.batch(
            pa.repeat(shard, len(seen_ids)), seen_ids, counts[seen_ids]
        )

    return sorted_docs.withColumn("text", sanitize_text("text")).mapInArrow(
        tokenize_partition, counts_schema.struct
    )


def _compress(
    shard_offsets: DataFrame,
    staging_dir: Folder,
    output_dir: Folder,
    lengths: np.ndarray,
) -> DataFrame:
    """Huffman-encode the staged ids of each (shard, start) to a file; return the segment index."""
    schema = OutputSchema(
        "file string, offset bigint, length bigint, start bigint, n_tokens bigint"
    )

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(lengths)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            filename = f"tokens-{row['shard']:07d}.huf"
            start = row["start"]
            segments = []
            with (
                staging_dir.open(str(row["shard"])) as source,
                output_dir.create(filename) as stream,
            ):
                for documents in pa.ipc.open_stream(source):
                    ids, bounds = from_lists(documents["ids"])
                    segment = _pack(code, documents["doc_id"], ids, bounds)
                    segments.append(
                        (filename, stream.tell(), len(segment), start, len(ids))
                    )
                    stream.write(segment)
                    start += len(ids)
            yield schema.batch_of_rows(segments)

    return shard_offsets.mapInArrow(compress_shards, schema.struct)


def _pack(
    code: CanonicalCode, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray
) -> bytes:
    entries = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    entries["n_tokens"] = np.diff(bounds)
    bitstream, checkpoints = code.encode(ids)
    body = entries.tobytes() + checkpoints.astype("<u8").tobytes() + bitstream
    return struct.pack(HEADER_FORMAT, MAGIC, len(entries), zlib.crc32(body)) + body


def _unpack(
    code: CanonicalCode, segment: bytes
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    magic, num_docs, checksum = struct.unpack_from(HEADER_FORMAT, segment)
    body = segment[struct.calcsize(HEADER_FORMAT) :]
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a segment of token ids is damaged")
    entries = np.frombuffer(body, DOCUMENT_DTYPE, num_docs)
    bounds = offsets(entries["n_tokens"])
    checkpoints = np.frombuffer(
        body, "<u8", -(-bounds[-1] // BLOCK_TOKENS), entries.nbytes
    )
    ids = code.decode(
        body[entries.nbytes + checkpoints.nbytes :], checkpoints, bounds[-1]
    )
    return pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]), ids, bounds
