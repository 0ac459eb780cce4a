import base64
import gzip
import hashlib
import io
import random
from datetime import datetime
from functools import partial
from itertools import batched, pairwise

import pytest
from pyspark.sql import functions as F

from deskmill.llm.archives import (
    archive_pages,
    base32_sha1,
    read_warc,
    restore_pages,
    write_warc,
)
from deskmill.llm.warc_records import (
    find_split_offsets,
    gzip_member,
    read_records,
    serialize_record,
    open_split,
)
from tests.llm.corpora import sort_rows

CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5)
PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic records that mimic other crawlers: an older WARC version, nonstandard casing, folded and repeated headers.
THIRD_PARTY_RECORDS = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nNote: one\r\n\ttwo\r\nNote: three\r\n"
    b"Content-Type: application/http;msgtype=response\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n",
)

ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "sized members": lambda records: b"".join(
        gzip_member(record, 1) for record in records
    ),
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
    "blocks": lambda records: b"".join(
        gzip.compress(bytes(chunk)) + b"\x00" for chunk in batched(b"".join(records), 5)
    ),
    "appended": lambda records: gzip_member(records[0], 1)
    + b"".join(map(gzip.compress, records[1:])),
}


def make_resource_records(blocks):
    return [serialize_record({"WARC-Type": "resource"}, block) for block in blocks]


def read_in_ranges(data, split_bytes):
    offsets = [0, *find_split_offsets(io.BytesIO(data), split_bytes), len(data)]
    splits = (
        open_split(io.BytesIO(data), start, stop) for start, stop in pairwise(offsets)
    )
    return [read_block() for split in splits for _, read_block in read_records(split)]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é😀"
    rows = [
        (1, "http://a.example/\r\nWARC-Type: forged", nested_record),
        (2, None, None),
        (3, "u3", ""),
        (4, "u4", "same"),
        (5, "u5", "same"),
        (5, "u5", "same"),
        (None, "u6", "same"),
        (None, "u7", "long " * 1_000_000),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS record_type", "3 AS holder"
    )
    archive_pages(pages_df, str(tmp_path), CAPTURED_AT)
    restored_df = restore_pages(
        spark,
        str(tmp_path),
        html=F.col("payload").cast("string"),
        digest=base32_sha1("payload"),
    )
    expected = [
        (
            1,
            "http://a.example/%0D%0AWARC-Type: forged",
            "response",
            None,
            nested_record,
        ),
        (2, None, "revisit", 3, ""),
        (3, "u3", "response", None, ""),
        (4, "u4", "revisit", 5, "same"),
        *[(5, "u5", "response", None, "same")] * 2,
        (None, "u6", "revisit", 5, "same"),
        (None, "u7", "response", None, rows[-1][2]),
    ]
    digests = (
        base64.b32encode(hashlib.sha1(row[-1].encode()).digest()).decode()
        for row in expected
    )
    assert sort_rows(restored_df) == sort_rows(
        (*row, digest) for row, digest in zip(expected, digests, strict=True)
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count(b"same") == 2 and archive_bytes.count(
        b"WARC-Date: 2026-01-02T03:04:05Z"
    ) == len(rows)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/new folder", CAPTURED_AT
    )
    assert restore_pages(spark, f"{tmp_path}/new folder").collect() == []


def test_reads_plain_and_gzipped_third_party_archives_and_skips_in_progress_files(
    spark, tmp_path
):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "lost-attempt.warc.gz.open").write_bytes(b"\x1f\x8b")
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "headers", "http_headers", "payload"
    )
    expected = [
        ("warcinfo", {}, None, b"info"),
        ("response", {"note": "one two, three"}, "HTTP/1.0 200 OK", b"body"),
    ]
    assert sort_rows(records_df) == sort_rows(expected * 3)
    assert records_df.select(F.spark_partition_id()).distinct().count() == 3


def test_predicate_pushdown_skips_decoding_filtered_payloads(spark, tmp_path):
    def make_member(record_type, uri, block):
        return gzip_member(
            serialize_record({"WARC-Type": record_type, "WARC-Target-URI": uri}, block),
            level=0,
        )

    # The second record's checksum is deliberately wrong, so that decoding its payload fails.
    corrupted_member = make_member("request", "ftp://b", bytes(9000))[:-8] + bytes(8)
    members = (
        make_member("resource", "http://a", b"one"),
        corrupted_member,
        make_member("resource", "h", b"two"),
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    record_type = F.col("record_type")
    uri = F.col("target_uri")
    predicates = (
        record_type == "resource",
        record_type != "request",
        record_type.isin("resource", "x"),
        uri.startswith("h"),
    )
    for predicate in (*predicates, F.col("content_length") < 10):
        assert sort_rows(
            read_warc(spark, str(tmp_path), predicate).select("payload")
        ) == [(b"one",), (b"two",)]
    assert (
        sort_rows(read_warc(spark, str(tmp_path), payloads=False).select("payload"))
        == [(None,)] * 3
    )
    with pytest.raises(Exception, match="a.warc.gz: .*incorrect data check"):
        read_warc(spark, str(tmp_path)).collect()


def test_filter_does_not_leak_into_other_queries_on_same_dataframe(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    warcinfo_df, response_df = (
        records_df.where(F.col("record_type") == record_type)
        for record_type in ("warcinfo", "response")
    )
    assert (
        warcinfo_df.count(),
        records_df.count(),
        warcinfo_df.union(response_df).count(),
    ) == (1, 2, 2)


@pytest.mark.parametrize("name", ["cut.warc", "cut.warc.gz"])
def test_truncated_archive_raises(spark, tmp_path, name):
    (tmp_path / name).write_bytes(
        (
            gzip_member(THIRD_PARTY_RECORDS[1], 1)
            if name.endswith("gz")
            else THIRD_PARTY_RECORDS[1]
        )[:-7]
    )
    with pytest.raises(Exception, match=f"{name}: "):
        read_warc(spark, str(tmp_path / name), payloads=False).collect()


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_reads_each_record_once_for_any_split_size(packing):
    rng = random.Random(8)
    # Synthetic payloads that look like the start of a WARC record or gzip member.
    fake_headers = [
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 2\r\n\r\nnot so",
        b"\x1f\x8b\x08" + rng.randbytes(300),
        b"WARC/",
    ]
    blocks = [
        b"",
        *fake_headers,
        *(rng.randbytes(rng.randrange(200)) for _ in range(10)),
    ]
    data = ARCHIVE_ENCODERS[packing](make_resource_records(blocks))
    for split_bytes in (1, 2, 7, 64, 333, len(data)):
        assert read_in_ranges(data, split_bytes) == blocks


@pytest.mark.parametrize(
    "pack",
    [bytes, partial(gzip.compress, compresslevel=0), partial(gzip_member, level=0)],
)
def test_archive_nested_in_payload_is_not_split(pack):
    blocks = [
        b"before",
        b"".join(map(pack, make_resource_records([b"inner", b"records"]))),
        b"after",
    ]
    data = b"".join(map(pack, make_resource_records(blocks)))
    assert len(find_split_offsets(io.BytesIO(data), 1)) == 2
    for split_bytes in range(1, len(data) + 1):
        assert read_in_ranges(data, split_bytes) == blocks


def test_large_file_is_split_across_partitions(spark, tmp_path):
    blocks = [b"block %d" % i for i in range(50)]
    (tmp_path / "large.warc.gz").write_bytes(
        ARCHIVE_ENCODERS["members"](make_resource_records(blocks))
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), split_bytes=2000, partition_bytes=1000)
    rows = records_df.select("payload", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.payload for row in rows) == sorted(blocks)
    assert len({row.task for row in rows}) >= 4


def test_appends_roll_over_into_new_files(spark, tmp_path):
    header_exprs = (
        "'resource' AS record_type",
        "string(id) AS record_id",
        "'2026' AS date",
    )
    records_df = spark.range(6, numPartitions=1).selectExpr(*header_exprs)
    write_warc(records_df, str(tmp_path), file_bytes=150, level=0)
    write_warc(records_df, str(tmp_path))
    assert sorted(file.suffix for file in tmp_path.iterdir()) == [
        ".gz",
        ".warc",
        ".warc",
        ".warc",
    ]
    assert read_warc(spark, str(tmp_path)).count() == 12
