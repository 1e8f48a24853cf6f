"""Write pages to WARC files and read them back by URL using a capture index.

An archive directory contains ``records/*.warc.gz`` and ``index/``. Each task attempt writes a
uniquely named file, and the index only references attempts that Spark accepted. A lost executor
can therefore leave an orphaned file, but never an incorrect index entry.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import capture_index, warc_records
from tillwise.llm.batches import OutputSchema, slice_column, chunk_by_size
from tillwise.llm.files import Folder
from tillwise.llm.hot_keys import salted_join
from tillwise.llm.scratch import Scratch
from tillwise.sizing import get_partition_count

# Records that start in the same file chunk of this size are fetched by the same task.
CHUNK_BYTES = 1 << 18


def write(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new directory.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` (nulls last)
    becomes the response record, and the rest, including exact duplicates of that row, become
    revisit records. Duplicate payloads are dropped map-side before the shuffle.
    """
    spark = pages.sparkSession
    archive_id = uuid.uuid4().hex
    folder = Folder(spark, path, new=True)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = OutputSchema(capture_index.CAPTURE_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        with folder.create(filename := f"records/{uuid.uuid4().hex}.warc.gz") as stream:
            for batch in chain([first_batch], batches):
                captures = []
                for chunk in slice_column(batch["payload"]):
                    for page in batch[chunk].to_pylist():
                        record = warc_records.build(page, date)
                        captures.append(
                            (page["url"], filename, stream.tell(), len(record))
                        )
                        stream.write(record)
                yield schema.batch_of_rows(captures)

    with Scratch(spark) as scratch:
        records = _plan_records(pages, min_revisit_bytes, archive_id, scratch)
        captures = scratch.table(records.mapInArrow(write_partition, schema.struct))
        capture_index.write(captures, f"{path}/index")


def fetch(urls: DataFrame, path: str, with_html: bool = True) -> DataFrame:
    """Fetch the records for each ``url`` in ``urls``, reading only their byte ranges.

    Returns ``url`` plus the fields of ``warc_records.Record``. URLs are matched on their index
    key, and a null URL matches pages that were written without one.
    """
    folder = Folder(urls.sparkSession, path)
    schema = OutputSchema(
        "url string, page_id bigint, payload_bytes bigint, payload_digest string, "
        "record_type string, refers_to bigint" + ", html string" * with_html
    )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(batch["length"].to_numpy(), 4 * CHUNK_BYTES):
                members = folder.read_ranges(batch[chunk])
                rows = [
                    (capture["url"], *warc_records.parse(member))
                    for capture, member in members
                ]
                yield schema.batch_of_rows([row[: len(schema.arrow)] for row in rows])

    captures = capture_index.lookup_captures(urls, f"{path}/index")
    chunk_id = F.floor(F.col("offset") / CHUNK_BYTES)
    partitioned = captures.repartition(get_partition_count(captures), "file", chunk_id)
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_records, schema.struct
    )


def _plan_records(
    pages: DataFrame, min_bytes: int, archive_id: str, scratch: Scratch
) -> DataFrame:
    """Return one row per record: responses carry a ``payload``, revisits an ``original``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.isnull("page_id").alias("unnumbered"),
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.octet_length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    large_pages = hashed_pages.filter(F.col("size") >= min_bytes)
    sort_keys = ["unnumbered", "page_id", "url"]
    response_id = _record_id(archive_id, F.hex("content")).alias("record_id")

    first_page = F.min(F.struct(*sort_keys, "size", "sha1", "payload")).alias("first")
    responses = (
        large_pages.groupBy("content").agg(first_page).select("first.*", response_id)
    )
    if min_bytes > 0:
        small_pages = hashed_pages.filter(F.col("size") < min_bytes).drop("content")
        random_id = F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
        responses = responses.unionByName(
            small_pages.withColumn("record_id", random_id)
        )

    metadata = scratch.table(
        large_pages.drop("payload").withColumn("row", F.monotonically_increasing_id())
    )
    original = F.min(F.struct(*sort_keys, "row", response_id)).alias("original")
    content_groups = metadata.groupBy("content").agg(
        original, F.count("*").alias("copies")
    )
    duplicates = scratch.table(content_groups.filter("copies > 1"))
    revisits = (
        salted_join(
            metadata, duplicates, "content", duplicates.select("content", "copies")
        )
        .filter("row != original.row")
        .withColumn("record_id", _record_id(archive_id, F.col("row").cast("string")))
        .drop("content", "row", "copies")
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _record_id(archive_id: str, name: Column) -> Column:
    """Build a name-based UUID so that a revisit can reference a record written by another task."""
    digest = F.sha1(F.concat(F.unhex(F.lit(archive_id)), name.cast("binary")))
    pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")
