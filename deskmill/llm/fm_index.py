"""An FM-index over a shard's sequence of word ids, with batched phrase search."""

import numpy as np

from deskmill.llm.arrays import lengths_to_offsets, run_starts, spread

SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition of zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, lowest bit first, so its leaves are the sorted symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self._levels = []
        for level in range(depth):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its own occurrences before the given position."""
        for bit_idx, level in enumerate(self._levels):
            positions = level.descend(positions, symbols >> bit_idx & 1)
        return positions

    def own_leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``leaf_rank`` of the symbol stored at each position."""
        for level in self._levels:
            positions = level.descend(positions, level.at(positions))
        return positions


def suffix_array(symbols: np.ndarray, symbol_bits: int) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. The sequence must end in a unique 0 sentinel."""
    size, prefix_len = len(symbols), 63 // symbol_bits
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_starts(keys[key_order])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order


class FMIndex:
    """The Burrows-Wheeler transform of symbols 1 to ``max_symbol``, with a suffix array sampled every 16 positions."""

    def __init__(self, symbols: np.ndarray, max_symbol: int):
        terminated = np.append(symbols, 0).astype(np.min_scalar_type(max_symbol))
        suffixes = suffix_array(terminated, max_symbol.bit_length())
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(terminated)
        self._transform = WaveletTree(terminated[suffixes - 1], max_symbol.bit_length())
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward-search each row of ``phrases`` and return the row index and start position of every match."""
        active_ids = np.arange(len(phrases))
        ranges = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            ranges = self._transform.leaf_rank(phrases[active_ids, column], ranges)
            has_match = ranges[0] < ranges[1]
            active_ids = active_ids[has_match]
            ranges = ranges[:, has_match]
        range_idx, offsets = spread(ranges[1] - ranges[0])
        return active_ids[range_idx], self._locate(ranges[0][range_idx] + offsets)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.own_leaf_rank(rows[~is_sampled])
        return positions
