"""Byte-level BPE encoding and decoding using a token ranks file.

Encoding has two paths. Pre-tokens that are already in the vocabulary are looked up in a minimal perfect hash. The rest
go through pairwise BPE merging, implemented with a heap over a linked list of their bytes.
"""

from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.llm.arrays import lengths_to_offsets
from deskmill.llm.frames import get_batch_texts, with_batch_columns
from deskmill.llm.perfect_hash import MISSING, PerfectHash
from deskmill.llm.pre_tokens import Splitter, tiktoken_classes
from deskmill.llm.vocabularies import read_ranks

# Standard byte-level BPE pre-tokenization: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PRE_TOKEN_CACHE_SIZE = 1 << 18
MAX_CACHED_PRE_TOKEN_BYTES = 64


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add a ``token_ids`` column. Each match of ``pattern`` is encoded separately, with no special tokens.

    Null or empty text yields an empty list. Rows are encoded independently, in O(n log n) for any pre-token length.
    """
    encoder = Encoder(read_ranks(docs.sparkSession, ranks_path), pattern)
    return with_batch_columns(
        docs,
        lambda batch: [encoder.encode(get_batch_texts(batch))],
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` to a binary ``decoded`` column: null if the list is null or has a null or unknown id."""
    tokens_by_rank = {
        rank: token
        for token, rank in read_ranks(encoded.sparkSession, ranks_path).items()
    }
    tokens = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )

    @F.arrow_udf("binary")
    def decode_tokens(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(MISSING).to_numpy()
        pieces = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        offsets = pa.array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
        )

    return encoded.withColumn("decoded", decode_tokens("token_ids"))


class Encoder:
    """Batch BPE encoder that encodes each distinct pre-token once per batch."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._ranks = ranks
        self._whole_tokens = PerfectHash(ranks)
        self._splitter = Splitter(pattern, tiktoken_classes())

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        split_texts = [
            pa.array(self._splitter.split(text.decode(errors="replace")), pa.binary())
            for text in texts
        ]
        pre_tokens = (
            pa.chunked_array(split_texts, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        distinct = pre_tokens.dictionary.to_pylist()
        ranks = self._whole_tokens.look_up(distinct).tolist()
        ids = [
            self._merge(piece) if rank == MISSING else (rank,)
            for piece, rank in zip(distinct, ranks, strict=True)
        ]
        ordered_ids = pa.array(ids, pa.list_(pa.int32())).take(pre_tokens.indices)
        offsets = np.asarray(ordered_ids.offsets)[
            lengths_to_offsets([len(pieces) for pieces in split_texts])
        ]
        return pa.ListArray.from_arrays(offsets, ordered_ids.values)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        return (
            self._cached_merge(piece)
            if len(piece) <= MAX_CACHED_PRE_TOKEN_BYTES
            else merge_bytes(self._ranks, piece)
        )

    @cached_property
    def _cached_merge(self) -> Callable[[bytes], tuple[int, ...]]:
        return lru_cache(PRE_TOKEN_CACHE_SIZE)(partial(merge_bytes, self._ranks))


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> tuple[int, ...]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Segments form a doubly linked list indexed by start offset. A heap entry is skipped as stale if the two segments
    beginning at its start offset no longer end at its stop offset.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != stop:
            continue
        next_start[start], next_start[middle], prev_start[stop] = stop, size, start
        if start and (rank := get_rank(piece[prev_start[start] : stop])) is not None:
            heappush(heap, (rank, prev_start[start], stop))
        if (
            stop < size
            and (rank := get_rank(piece[start : next_start[stop]])) is not None
        ):
            heappush(heap, (rank, start, next_start[stop]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tuple(ids)
