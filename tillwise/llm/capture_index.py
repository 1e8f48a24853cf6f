"""A two-level index from URLs to the byte ranges of their captures.

Captures are sorted by a SURT-style key that starts with the reversed host, so a site and its
subdomains are adjacent. Each shard is a file of gzip-compressed blocks of CDXJ lines, with a sparse
sidecar index of every block's first and last key. A lookup binary-searches the shard list and then
the block index, reads only the blocks that may contain the key, and binary-searches those.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import OutputSchema, with_computed_columns, sanitize_text
from tillwise.llm.files import Folder
from tillwise.sizing import collect_bounded, get_partition_count

BLOCK_LINES = 1000
SHARD_LINES = 250_000
MAX_SHARDS = 500_000

CAPTURE_SCHEMA = "url string, file string, offset bigint, length bigint"

# Capture groups: host, port, path and query string.
_URL_PATTERN = (
    r"(?is)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"
)


def url_key(column: str) -> Column:
    """``org,example)/a?x=1&y=2`` for ``https://www.Example.org/a?y=2&x=1#top``.

    A null URL has the key of the empty one.
    """
    url = F.regexp_replace(F.trim(sanitize_text(column)), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(F.lower(host), r"^www\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def write(
    df: DataFrame,
    path: str,
    block_lines: int = BLOCK_LINES,
    shard_lines: int = SHARD_LINES,
) -> None:
    """Write an index of materialized captures (url, file, offset, length) to a new directory.

    Captures of the same URL may span multiple blocks and shards, so hot URLs do not cause skew.
    """
    folder = Folder(df.sparkSession, path, new=True)
    schema = OutputSchema("shard int, first_key string, last_key string")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        block_index = []
        with folder.create(f"{shard:07d}.cdxj.gz") as stream:
            for batch in chain([first_batch], batches):
                for start in range(0, len(batch), block_lines):
                    rows = batch.slice(start, block_lines).to_pydict()
                    block = gzip.compress("".join(rows["line"]).encode(), 6, mtime=0)
                    block_index.append(
                        (rows["key"][0], rows["key"][-1], stream.tell(), len(block))
                    )
                    stream.write(block)
        with folder.create(f"{shard:07d}.directory.json") as stream:
            stream.write(json.dumps(block_index).encode())
        yield schema.batch([shard], [block_index[0][0]], [block_index[-1][1]])

    payload = F.to_json(F.struct("url", "file", "offset", "length"))
    lines_df = df.withColumn("key", url_key("url"))
    lines_df = lines_df.withColumn(
        "line", F.concat("key", F.lit(" "), payload, F.lit("\n"))
    )
    sort_cols = ["key", "file", "offset"]
    num_shards = max(get_partition_count(df), df.count() // shard_lines)
    sorted_df = lines_df.repartitionByRange(
        num_shards, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    shards_df = sorted_df.select("key", "line").mapInArrow(write_shard, schema.struct)
    shards_df.write.parquet(f"{path}/shards")


def lookup_captures(urls_df: DataFrame, path: str) -> DataFrame:
    """Return the captures (url, file, offset, length) sharing a key with a ``url`` in ``urls_df``.

    Lookup keys are deduplicated, so each capture is returned once. Only the shard list is
    collected to the driver, and its size is checked against ``MAX_SHARDS``.
    """
    spark = urls_df.sparkSession
    folder = Folder(spark, path)
    shards_df = spark.read.parquet(f"{path}/shards")
    shards_df = shards_df.select("first_key", "last_key", "shard")
    shards = sorted(map(tuple, collect_bounded(shards_df, MAX_SHARDS, "index shards")))

    def find_shards(keys: pa.Array) -> list[list]:
        return [
            [
                [shard for *_, shard in _find_covering_entries(shards, key)]
                for key in keys.to_pylist()
            ]
        ]

    schema = OutputSchema("fields string")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys_by_shard = defaultdict(list)
            for row in batch.to_pylist():
                keys_by_shard[row["shard"]].append(row["key"])
            for shard, keys in keys_by_shard.items():
                yield from map(schema.batch, _search_shard(folder, shard, keys))

    keys_df = urls_df.select(url_key("url").alias("key")).distinct()
    routed_df = with_computed_columns(
        keys_df, F.col("key"), find_shards, "shards array<int>"
    )
    matches_df = (
        routed_df.select("key", F.explode("shards").alias("shard"))
        .repartition(max(len(shards), 1), "shard")
        .sortWithinPartitions("shard", "key")
        .mapInArrow(search_partition, schema.struct)
    )
    return matches_df.select(
        F.from_json("fields", CAPTURE_SCHEMA).alias("capture")
    ).select("capture.*")


def _find_covering_entries(entries: Sequence[Sequence], key: str) -> Sequence[Sequence]:
    """Binary-search sorted (first key, last key, ...) entries for ranges containing ``key``."""
    start = bisect_left(entries, key, key=lambda entry: entry[1])
    return entries[start : bisect_right(entries, key, key=lambda entry: entry[0])]


def _search_shard(folder: Folder, shard: int, keys: list[str]) -> Iterator[list[str]]:
    """Yield the JSON payloads of the lines matching ``keys``, one list per block."""
    block_index = json.loads(folder.read(f"{shard:07d}.directory.json"))
    keys_by_block = defaultdict(list)
    for key in keys:
        for *_, offset, length in _find_covering_entries(block_index, key):
            keys_by_block[offset, length].append(key)
    with folder.open(f"{shard:07d}.cdxj.gz") as stream:
        for (offset, length), lookup_keys in keys_by_block.items():
            lines = (
                gzip.decompress(stream.read_at(length, offset))
                .decode()
                .split("\n")[:-1]
            )
            line_keys, payloads = zip(*(line.split(" ", 1) for line in lines))
            matches = (
                payloads[bisect_left(line_keys, key) : bisect_right(line_keys, key)]
                for key in lookup_keys
            )
            yield list(chain.from_iterable(matches))
