"""Tests for WARC archives and their capture index. All URLs and pages are synthetic."""

import base64
import gzip
import hashlib
import json
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS
from tillwise.llm import capture_index, warc
from tillwise.sizing import create_small_dataframe

PAGES = [
    *(
        (10 + n, f"https://odd.example.org/{n}", html)
        for n, html in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (100 + n, "http://hot.example.com/", f"<p>version {n % 3}</p>")
        for n in range(30)
    ),
    *[(3, "http://example.net/twice", "<p>twice</p>")] * 2,
    (None, "http://example.net/no id\r\nX: é", "<p>twice</p>"),
    (4, None, "WARC/1.1\r\nContent-Length: 1\r\n\r\n" * 50_000),
]


def create_urls_df(spark, *urls):
    return create_small_dataframe(spark, zip(urls), "url string")


def expected_records(min_bytes):
    page_id_by_payload, records = {}, []
    for page_id, url, html in sorted(
        PAGES, key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in page_id_by_payload and len(payload) >= min_bytes:
            records.append(
                (
                    url,
                    page_id,
                    len(payload),
                    digest,
                    "revisit",
                    page_id_by_payload[payload],
                    None,
                )
            )
        else:
            page_id_by_payload[payload] = page_id
            records.append(
                (url, page_id, len(payload), digest, "response", None, html or "")
            )
    return Counter(records)


@pytest.mark.parametrize("min_bytes", [0, 13])
def test_pages_round_trip_through_well_formed_archives(spark, tmp_path, min_bytes):
    pages_df = create_small_dataframe(spark, PAGES, SCHEMAS["pages"]).withColumn(
        "size", F.lit("clash")
    )
    warc.write(pages_df, str(tmp_path), min_bytes)
    assert Counter(warc.fetch(pages_df, str(tmp_path)).collect()) == expected_records(
        min_bytes
    )

    headers = []
    for archive in tmp_path.glob("records/*"):
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            length = int(headers[-1]["Content-Length"])
            assert (
                raw_header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(headers_by_id) == len(PAGES)
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_url_keys_start_with_reversed_host(spark):
    keys = {
        "https://www.Example.org/a?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@blog.example.org:80": "org,example,blog)/",
        "example.org:8080/A b": "org,example:8080)/A%20b",
        None: ")/",
    }
    assert (
        dict(
            create_urls_df(spark, *keys)
            .select("url", capture_index.url_key("url"))
            .collect()
        )
        == keys
    )


def test_lookup_prunes_blocks_by_key_range(spark, tmp_path):
    hot_url = "http://hot.example.com/"
    rare_url = "http://s7.example.org/7"
    rows = [
        (f"http://s{n % 9}.example.org/{n}" if n % 3 else hot_url, "f", n, 1)
        for n in range(600)
    ]
    captures_df = create_small_dataframe(spark, rows, capture_index.CAPTURE_SCHEMA)
    capture_index.write(captures_df, str(tmp_path), block_lines=8, shard_lines=50)

    num_zeroed = 0
    for block_index_path in tmp_path.glob("*.directory.json"):
        shard = Path(str(block_index_path).replace("directory.json", "cdxj.gz"))
        content = bytearray(shard.read_bytes())
        for _, _, offset, length in json.loads(block_index_path.read_text()):
            lines = gzip.decompress(content[offset : offset + length]).decode()
            if f'"{hot_url}"' not in lines and f'"{rare_url}"' not in lines:
                content[offset : offset + length], num_zeroed = (
                    bytes(length),
                    num_zeroed + 1,
                )
        shard.write_bytes(content)

    urls_df = create_urls_df(
        spark, hot_url, hot_url, rare_url, "http://aaa/", "http://zzz/"
    )
    actual = capture_index.lookup_captures(urls_df, str(tmp_path)).collect()
    assert sorted(actual) == sorted(
        row for row in rows if row[0] in (hot_url, rare_url)
    )
    assert num_zeroed > 40
