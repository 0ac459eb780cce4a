import random
import sys
import unicodedata

import numpy as np
import pytest
import tiktoken

from deskmill.llm import bpe
from deskmill.llm.perfect_hash import MISSING, PerfectHash
from deskmill.llm.pre_tokens import Splitter, tiktoken_classes
from deskmill.llm.vocabularies import BPE_RANKS_FILE, read_ranks, vocabulary_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("size", [1, 2, 3, 50, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = [b"\x00" * (i % 45) + b"%d" % (i // 45) for i in range(size)]
    table = PerfectHash({key: 7 * i for i, key in enumerate(keys)})
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.look_up([*keys, b"", b"absent"]).tolist() == [
        *range(0, 7 * size, 7),
        MISSING,
        MISSING,
    ]


@pytest.mark.parametrize("name", [BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken(spark, name):
    rng = random.Random(4)
    ranks = read_ranks(spark, vocabulary_path(name))
    assigned_chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if unicodedata.category(chr(code_point)) not in ("Cn", "Cs", "Co")
    ]
    fragments = [
        "a",
        "aa",
        "the",
        "'s",
        "'LL",
        "0",
        "é",
        "!",
        "<|endoftext|>",
        " ",
        " ",
        *filter(str.isspace, assigned_chars),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    texts += ["".join(f"{char}'s " for char in assigned_chars), "ab" * 5000, " " * 5000]
    texts.append(
        "".join(f"{chr(code_point)}'s " for code_point in range(0x32000, 0x34000))
    )
    encoded = bpe.Encoder(ranks, bpe.SPLIT_PATTERN).encode(
        [text.encode() for text in texts]
    )
    assert encoded.to_pylist() == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_pre_tokenization_matches_tiktoken_for_all_code_points():
    # Synthetic vocabulary: every byte merges with a following apostrophe, letter or digit, so token IDs expose every boundary.
    tokens = [
        bytes([byte]) + suffix
        for suffix in (b"", b"'", b"a", b"1")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    splitter = Splitter(bpe.SPLIT_PATTERN, tiktoken_classes())
    reference_encoding = make_tiktoken_encoding(ranks)
    chars = [
        chr(code_point)
        for code_point in range(1, sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    presplit_encoding = tiktoken.Encoding(
        "split", pat_str="[^\0]+", mergeable_ranks=ranks, special_tokens={}
    )
    for suffix in ("'s\n", "a\n", "1\n"):
        text = suffix.join([*chars, ""])
        assert np.array_equal(
            presplit_encoding.encode_ordinary("\0".join(splitter.split(text))),
            reference_encoding.encode_ordinary(text),
        )


def test_documents_round_trip_byte_for_byte(spark, sample_dir):
    path = vocabulary_path(BPE_RANKS_FILE)
    reference_encoding = make_tiktoken_encoding(read_ranks(spark, path))
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
        + EDGE_CASE_ROWS
    )
    result = (
        bpe.decode(bpe.encode(documents(rows), path), path)
        .fillna("")
        .toArrow()
        .to_pylist()
    )
    assert len(result) == len(rows)
    for row in result:
        assert (row["token_ids"], row["decoded"]) == (
            reference_encoding.encode_ordinary(row["text"]),
            row["text"].encode(),
        )


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [[15496, 995], [], None, [15496, None], [50256], [-1]]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = (
        bpe.decode(encoded_df, vocabulary_path(BPE_RANKS_FILE))
        .toArrow()["decoded"]
        .to_pylist()
    )
    assert decoded == [b"Hello world", b"", None, None, None, None]
