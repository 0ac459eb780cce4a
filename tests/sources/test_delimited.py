"""Tests for reading and writing delimited files."""

import csv
import io
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from deskmill.sources.delimited import (
    read_delimited,
    read_export,
    read_flat_file,
    read_mixed_encoding_csv,
    write_delimited,
)
from tests.support.frames import at, create_df, sort_rows, rows, settings

SCHEMA = "id int, text string"


def _key_by_file_name(skipped: dict[str, str]) -> dict[str, str]:
    return {Path(path).name: reason for path, reason in skipped.items()}


def test_unions_files_with_different_layouts_and_encodings(spark, tmp_path):
    (tmp_path / "a b [1].csv").write_bytes(
        '﻿id;text\r\n1;"x;""y""\r\nz"\r\n2;NA\r\n3;\r\n'.encode()
    )
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "b.csv").write_bytes(
        "text,año,id,text\n ñ€\\ ,0,4,second\n".encode("cp1252")
    )
    (tmp_path / "lacking.csv").write_text("id\n5\n")
    (tmp_path / "empty.csv").write_text("")
    scan = read_delimited(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert rows(scan.rows, "id", "text") == [
        (1, 'x;"y"\nz'),
        (2, "NA"),
        (3, None),
        (4, " ñ€\\ "),
    ]
    assert _key_by_file_name(scan.skipped) == {
        "lacking.csv": "missing columns: text",
        "empty.csv": "empty file",
    }


def test_file_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id;text\r\n" + '1;"ñ;""b"""\r\n' * 500, encoding="cp1252"
    )
    with settings(spark_sql_files_maxPartitionBytes="1024"):
        result_df = read_delimited(
            spark, str(tmp_path), StructType.fromDDL(SCHEMA)
        ).rows
        assert rows(result_df, "id", "text") == [(1, 'ñ;"b"')] * 500
        assert result_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize(
    ("encoding", "separator", "split_bytes"),
    [("utf-8", ";", 97), ("cp1252", ",", 1024)],
)
def test_file_with_multiline_fields_is_split_across_partitions(
    spark, tmp_path, encoding, separator, split_bytes
):
    rng = random.Random(split_bytes)
    # Synthetic data: quoted fields with embedded quotes, delimiters and newlines; unquoted fields with stray quotes.
    tokens = [
        "ñ",
        " ",
        '""',
        '""""',
        separator,
        "\n",
        "\r\n",
        "\n\n",
        "\r",
        f"\n9{separator}x",
    ]
    quoted = [
        f'"{"".join(rng.choices(tokens, k=rng.randrange(9)))}"' for _ in range(400)
    ]
    fields = [
        *quoted,
        *['5" disk', 'disk 5"', "plain", ""] * 30,
        '"' + "a long letter\n" * 200 + '"',
    ]
    rng.shuffle(fields)
    records = (
        separator.join([fields[i - 200], str(i), fields[i]])
        for i in range(200, len(fields))
    )
    text = f"text{separator}id{separator}more\r\n" + "".join(
        row + rng.choice(["\n", "\r\n\r\n"]) for row in records
    )
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(text.rstrip().encode(encoding))
    reader = csv.DictReader(
        io.StringIO(re.sub("\r\n?", "\n", text)), delimiter=separator
    )
    expected = [
        (int(row["id"]), row["text"] or None, row["more"] or None) for row in reader
    ]
    with settings(
        spark_sql_files_maxPartitionBytes=str(split_bytes),
        spark_sql_adaptive_enabled="false",
    ):
        result_df = read_delimited(
            spark, str(tmp_path), StructType.fromDDL(f"{SCHEMA}, more string")
        ).rows
        actual = rows(
            result_df.selectExpr("id", "text", "more", "spark_partition_id()")
        )
    assert [row[:3] for row in actual] == sort_rows(expected * 2) and len(
        {row[3] for row in actual}
    ) >= 8


def test_keep_empty_preserves_empty_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;text\n;\n")
    scan = read_delimited(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), keep_empty=True
    )
    assert rows(scan.rows, "id", "text") == [(None, "")]


def test_unquoted_flat_file_is_skipped_entirely_if_malformed(spark, tmp_path):
    (tmp_path / "good.txt").write_text(
        'id;text\r\n1;ñ;"b\r\n' + "2;\r\n" * 500, encoding="cp1252"
    )
    (tmp_path / "short.txt").write_text("id;text\r\n3;a\r\n4\r\n")
    (tmp_path / "other.txt").write_text("text;id\r\na;5\r\n")
    with settings(spark_sql_files_maxPartitionBytes="256"):
        scan = read_flat_file(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
        assert rows(scan.rows, "id", "text") == [(1, 'ñ;"b'), *[(2, None)] * 500]
    assert _key_by_file_name(scan.skipped) == {
        "short.txt": "short row",
        "other.txt": "wrong header",
    }


def test_invalid_utf8_falls_back_to_windows_1252_for_entire_file(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"k;v\n1;\xc3\xb1\n")
    (tmp_path / "b").write_bytes(b"k;v\n2;\xc3\xb1\n3;\x80\x81;\n")
    result_df = read_mixed_encoding_csv(spark, str(tmp_path), {"k": "id", "v": "text"})
    expected = [
        ("1", "ñ", "utf-8"),
        ("2", "Ã±", "windows-1252"),
        ("3", "€\x81;", "windows-1252"),
    ]
    assert rows(result_df, "id", "text", "encoding") == expected


@pytest.mark.parametrize("encoding", ["utf-8", "windows-1252"])
def test_export_round_trip_preserves_values(spark, tmp_path, encoding):
    texts = ["a\nb", "a\r\nb", "a\rb", "x\r", " ñ€ ", '"', 'a\\";b', "NULL", "#1", None]
    records = [
        (text, n, at("2026-01-01 10:00:00.000001"), text)
        for n, text in enumerate(texts)
    ]
    source_df = create_df(
        "first string, id int, at timestamp_ntz, last string", *records
    )
    folder = tmp_path / "export"
    write_delimited(source_df.coalesce(1), str(folder), encoding=encoding)
    content = next(folder.glob("*.csv")).read_bytes()
    assert (
        content.startswith(b"first;id;at;last\r\n") and "ñ€".encode(encoding) in content
    )
    assert rows(
        read_export(spark, str(folder), source_df.schema, encoding=encoding)
    ) == sort_rows(records)
