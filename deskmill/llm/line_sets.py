"""Executor-side logic for the line similarity join: token sets, prefix filtering and posting list search.

With tokens in one global order, two similar sets share a token among the first few of each: their *prefixes*. A
*posting* is one prefix token of one line. When two lines appear in the same posting list, three lower bounds on their
symmetric difference prune most pairs without comparing the sets. These use the set sizes, the token's positions, and
the parity bitmaps of the tokens after it. Long lines saturate a bitmap, so they get longer prefixes and must be paired
in several lists.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from deskmill.llm.arrays import lengths_to_offsets, to_binary_array, run_starts, spread
from deskmill.llm.frames import get_batch_texts
from deskmill.llm.words import NON_WHITESPACE_PATTERN, TokenizedTexts, mix64

TOKENS_PER_PREFIX_EXTENSION = 64
RARITY_STEPS_PER_DOUBLING = 5
BITMAP_COLUMNS = ("low_bits", "high_bits")

LINE_SCHEMA = (
    "doc_id long, text_hash long, line_no int, digest_a long, digest_b long, match_doc_id long, match_line_no int, "
    "size int, low_bits long, high_bits long, prefix binary"
)
POSTING_LAYOUT = {
    "token": np.int32,
    "doc_id": np.int64,
    "line_no": np.int32,
    "size": np.int32,
    "position": np.int32,
    "low_bits": np.int64,
    "high_bits": np.int64,
}
# A candidate pair row has the earlier line and the number of hits required; an unfinished posting row has its token.
SEARCH_RESULT_SCHEMA = (
    "doc_id long, line_no int, match_doc_id long, match_line_no int, needed int, "
    "token int, size int, position int, low_bits long, high_bits long"
)

Postings = dict[str, np.ndarray]


def rarity_classes(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to a one-byte logarithmic scale, rounding up."""
    return np.ceil(
        RARITY_STEPS_PER_DOUBLING * np.log2(np.maximum(counts, 1, dtype=np.float32))
    ).astype(np.uint8)


def tokens_to_cells(tokens: np.ndarray, n_cells: int) -> np.ndarray:
    return (tokens & n_cells - 1).astype(np.int64)


def count_posting_list_splits(
    tokens: np.ndarray, rarity: np.ndarray, max_list_size: int
) -> np.ndarray:
    """Return the number of splits for each posting list, using the token's count as an upper bound on its length."""
    split_counts = np.ceil(
        np.exp2(np.arange(256) / RARITY_STEPS_PER_DOUBLING) / max_list_size
    ).astype(np.uint64)
    return split_counts[rarity[tokens_to_cells(tokens, len(rarity))]]


def describe_lines(
    batch: pa.RecordBatch, rarity: np.ndarray, min_percent: int
) -> pa.RecordBatch:
    """Return a row per line with tokens. A duplicate token set is matched to its first occurrence in the batch."""
    lines = [text.split(b"\n") for text in get_batch_texts(batch)]
    rows, line_nos = spread(np.array([len(doc_lines) for doc_lines in lines]))
    token_lines, tokens = _build_sorted_token_sets(
        list(chain.from_iterable(lines)), rarity
    )
    starts = np.flatnonzero(run_starts(token_lines))
    rows = rows[token_lines[starts]]
    line_nos = line_nos[token_lines[starts]]
    sizes = np.diff(starts, append=len(tokens))
    ids = batch["doc_id"].to_numpy()[rows]
    hashes = batch["text_hash"].to_numpy()[rows]
    line_nos = line_nos.astype("i4")
    digests = [
        np.add.reduceat(mix64(values), starts).view(np.int64)
        for values in (tokens, ~tokens)
    ]

    order = np.lexsort((hashes, line_nos, ids, *digests))
    is_group_start = run_starts(*(digest[order] for digest in digests))
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    is_first = (ids == ids[earliest]) & (line_nos == line_nos[earliest])

    keys = tokens.astype(np.uint32)
    prefix_lengths = (
        np.minimum(
            sizes * (100 - min_percent) // 100
            + 1
            + sizes // TOKENS_PER_PREFIX_EXTENSION,
            sizes,
        )
        * is_first
    )
    line_indices, positions = spread(prefix_lengths)
    columns = {
        "doc_id": ids,
        "text_hash": hashes,
        "line_no": line_nos,
        "digest_a": digests[0],
        "digest_b": digests[1],
        "match_doc_id": pa.array(ids[earliest], mask=is_first),
        "match_line_no": pa.array(line_nos[earliest], mask=is_first),
        "size": sizes.astype(np.int32),
        **{
            name: np.bitwise_xor.reduceat(bits, starts)
            for name, bits in _bits(keys).items()
        },
        "prefix": to_binary_array(
            keys[starts[line_indices] + positions], lengths_to_offsets(prefix_lengths)
        ),
    }
    return pa.record_batch(columns).take(
        np.sort(
            order[
                is_group_start | run_starts(ids[order], line_nos[order], hashes[order])
            ]
        )
    )


def postings_of(lines: pa.RecordBatch) -> Postings:
    """Build postings from ``describe_lines`` output, each with the parity bitmaps of the tokens that follow it."""
    prefixes = lines["prefix"].to_pylist()
    keys = np.frombuffer(b"".join(prefixes), np.uint32)
    line_indices, positions = spread(
        np.array([len(prefix) // 4 for prefix in prefixes])
    )
    postings = {
        name: lines[name].to_numpy()[line_indices]
        for name in ("doc_id", "line_no", "size", *BITMAP_COLUMNS)
    }
    for name, bits in _bits(keys).items():
        running_xor = np.bitwise_xor.accumulate(bits)
        postings[name] ^= (
            running_xor ^ (running_xor ^ bits)[np.arange(len(keys)) - positions]
        )
    return postings | {"token": keys.view(np.int32), "position": positions}


class PostingLists:
    """Posting lists for one bucket's tokens, each sorted by line size and then by document id."""

    def __init__(self, postings: Postings, min_percent: int):
        keys = postings["token"].astype(np.int64) << 32 | postings["size"]
        order = np.lexsort((postings["doc_id"], keys))
        self.postings = {name: values[order] for name, values in postings.items()}
        self._keys = keys[order]
        self._sizes, self._positions = (
            self.postings[name].astype(np.int64) for name in ("size", "position")
        )
        self._low, self._high = (
            self.postings[name].view(np.uint64) for name in BITMAP_COLUMNS
        )
        self._extra = self._sizes // TOKENS_PER_PREFIX_EXTENSION
        # The symmetric difference of two similar lines is at most _spare / _whole of their combined size.
        self._min_percent = min_percent
        self._spare = 100 - min_percent
        self._whole = 100 + min_percent

    def search(self, is_split: np.ndarray, max_candidates: int) -> pa.Table:
        """Return candidate pairs that pass all filters, plus unfinished postings, including all those in split lists."""
        lefts, rights, capped, skipped = self._walk(max_candidates)
        representatives, members = self._meet_leaders(capped, np.flatnonzero(skipped))
        candidates = self._meetings(
            np.concatenate([lefts, representatives]), np.concatenate([rights, members])
        )
        unfinished = pa.table(self.postings).filter(is_split | skipped)
        return pa.concat_tables([candidates, unfinished], promote_options="default")

    def _walk(
        self, max_candidates: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scan the eligible size range for each posting that passes the position filter as a pair's smaller line.

        Each scan stops after ``max_candidates`` hits, since a group of near-duplicates would otherwise produce all its
        pairs. Returns the pairs' left and right indices, the capped postings, and a mask of capped or skipped postings.
        """
        keys = self._keys
        sizes = self._sizes
        positions = self._positions
        low = self._low
        # Each line's share of the differences allowed after the token, rounded up, for use as a cheap pre-filter.
        diff_budget = (
            -(-sizes * self._spare // self._whole)
            - positions
            + np.minimum(self._extra, positions)
        )
        left = np.flatnonzero(
            (positions - self._extra) * self._whole <= sizes * self._spare
        )
        stops = np.searchsorted(
            keys,
            keys[left] + sizes[left] * self._spare // self._min_percent,
            side="right",
        )
        right = left + 1
        hit_counts = np.zeros(len(keys), np.int32)
        pairs = [np.zeros((2, 0), np.int64)]
        capped_scans = [np.zeros((3, 0), np.int64)]
        while (active := np.flatnonzero(right < stops)).size:
            left, right, stops = left[active], right[active], stops[active]
            hits = np.flatnonzero(
                np.bitwise_count(low[left] ^ low[right])
                <= diff_budget[left] + diff_budget[right]
            )
            hits = hits[self._within_bounds(left[hits], right[hits])]
            pairs.append([left[hits], right[hits]])
            hit_counts[left[hits]] += 1
            right += 1
            capped = hits[
                (hit_counts[left[hits]] >= max_candidates) & (right[hits] < stops[hits])
            ]
            capped_scans.append([left[capped], right[capped], stops[capped]])
            stops[capped] = 0
        capped, skip_starts, stops = np.concatenate(capped_scans, axis=1)
        start_counts, stop_counts = (
            np.bincount(bounds, minlength=len(keys) + 1)
            for bounds in (skip_starts, stops)
        )
        skipped = np.cumsum(start_counts - stop_counts)[:-1] > 0
        skipped[capped] = True
        return *np.concatenate(pairs, axis=1), capped, skipped

    def _meet_leaders(
        self, capped: np.ndarray, skipped: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair skipped postings with the earliest capped posting in their list, which they are likely to duplicate."""
        tokens = self.postings["token"]
        sorted_capped = capped[
            np.lexsort((self.postings["doc_id"][capped], tokens[capped]))
        ]
        representatives = sorted_capped[
            np.searchsorted(tokens[sorted_capped], tokens[skipped])
        ]
        is_candidate = self._within_bounds(representatives, skipped)
        return representatives[is_candidate], skipped[is_candidate]

    def _within_bounds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether two lines can be similar, assuming this token is among the first that they share."""
        sizes, positions = self._sizes, self._positions
        shared_before = np.minimum.reduce(
            [self._extra[a], self._extra[b], positions[a], positions[b]]
        )
        hamming_distance = np.bitwise_count(
            self._low[a] ^ self._low[b]
        ) + np.bitwise_count(self._high[a] ^ self._high[b])
        suffix_differences = np.maximum(
            hamming_distance, np.abs(sizes[a] - positions[a] - sizes[b] + positions[b])
        )
        differences = (
            positions[a] + positions[b] - 2 * shared_before + suffix_differences
        )
        return differences * self._whole <= (sizes[a] + sizes[b]) * self._spare

    def _meetings(self, a: np.ndarray, b: np.ndarray) -> pa.Table:
        ids = self.postings["doc_id"]
        line_nos = self.postings["line_no"]
        same_id = ids[a] == ids[b]
        in_order = np.where(same_id, line_nos[a] < line_nos[b], ids[a] < ids[b])
        earlier = np.where(in_order, a, b)
        later = np.where(in_order, b, a)
        columns = {
            "doc_id": ids[later],
            "line_no": line_nos[later],
            "match_doc_id": ids[earlier],
            "match_line_no": line_nos[earlier],
            "needed": (np.minimum(self._extra[a], self._extra[b]) + 1).astype(np.int32),
        }
        return pa.table(columns).filter(~same_id | (line_nos[a] != line_nos[b]))


def are_similar(line: bytes, other: bytes, min_percent: int) -> bool:
    tokens = set(line.lower().split())
    other_tokens = set(other.lower().split())
    n_common = len(tokens & other_tokens)
    return n_common > 0 and 100 * n_common >= min_percent * (
        len(tokens) + len(other_tokens) - n_common
    )


def _build_sorted_token_sets(
    lines: Sequence[bytes], rarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and distinct token hashes, by line and rarest first. A hash's top byte is its rarity class."""
    words = TokenizedTexts(lines, NON_WHITESPACE_PATTERN, lower=True)
    encoded = pa.array(words.hashes() >> 8).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    tokens = (
        rarity[tokens_to_cells(distinct, len(rarity))].astype(np.uint64) << 56
        | distinct
    )
    by_rarity = np.argsort(tokens)
    ranks = np.argsort(by_rarity)[encoded.indices.to_numpy()]
    entries = np.sort(np.arange(len(lines)).repeat(words.counts) << 32 | ranks)
    entries = entries[run_starts(entries)]
    return entries >> 32, tokens[by_rarity][entries & 0xFFFFFFFF]


def _bits(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Map each token to one bit of a 128-bit bitmap, stored as two 64-bit words."""
    bit = np.int64(1) << (keys >> 25 & 63)
    high = bit * (keys >> 31)
    return dict(zip(BITMAP_COLUMNS, (bit ^ high, high), strict=True))
