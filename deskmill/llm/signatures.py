"""Executor-side near-duplicate detection: shingle sets, MinHash signatures and pairwise comparison within a tile."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from deskmill.llm.arrays import lengths_to_offsets
from deskmill.llm.words import mix64, shingle_sets

_SHINGLES_PER_CHUNK = 256
_DEVIATIONS = 5


class TileMember(NamedTuple):
    """A shingle set in a tile. Sets sharing a ``label`` are already connected; a ``probe`` is compared with the rest."""

    set_id: int
    doc_id: int
    label: int
    probe: bool
    signature: bytes
    shingles: np.ndarray


@dataclass(frozen=True)
class MinHash:
    """The Jaccard threshold for near duplicates and the MinHash LSH scheme used to find candidate pairs.

    With 32 bands of 4 hashes, the probability that a pair shares no band is 5 in a million at similarity 0.75, and
    less than one in ten billion at 0.85.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_minima: int = 4

    @property
    def size(self) -> int:
        return self.bands * self.band_minima

    @cached_property
    def min_agreement(self) -> float:
        """Minimum number of matching hashes: five standard deviations below the expected count at the threshold."""
        threshold = self.min_percent / 100
        return self.size * threshold - _DEVIATIONS * math.sqrt(
            self.size * threshold * (1 - threshold)
        )

    @cached_property
    def _coefficients(self) -> np.ndarray:
        return mix64(np.arange(1, 2 * self.size + 1, dtype=np.uint64)).reshape(
            2, self.size, 1
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        return shingle_sets(texts, self.shingle_words)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature using ``size`` multiply-add-shift hash functions (a strongly universal family)."""
        multipliers, addends = self._coefficients
        keys = shingles & 0xFFFFFFFF
        min_hashes = np.full(self.size, np.iinfo(np.uint64).max, np.uint64)
        for offset in range(0, len(keys), _SHINGLES_PER_CHUNK):
            hashes = multipliers * keys[offset : offset + _SHINGLES_PER_CHUNK]
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype("<u4").tobytes()

    def spanning_links(
        self, members: Sequence[TileMember]
    ) -> Iterator[tuple[TileMember, TileMember]]:
        """Yield a spanning forest of (member, probe) edges, prefiltered by signature and verified by exact Jaccard."""
        signatures = np.frombuffer(
            b"".join(member.signature for member in members), "<u4"
        ).reshape(-1, self.size)
        labels = np.array([member.label for member in members])
        for probe_idx, probe in enumerate(members):
            if not probe.probe:
                continue
            candidates = np.flatnonzero(labels != labels[probe_idx])
            candidates = candidates[
                (signatures[candidates] == signatures[probe_idx]).sum(axis=1)
                >= self.min_agreement
            ]
            if not len(candidates):
                continue
            for match_idx in candidates[
                self._similar(probe.shingles, [members[i].shingles for i in candidates])
            ]:
                if labels[match_idx] != labels[probe_idx]:
                    labels[labels == labels[match_idx]] = labels[probe_idx]
                    yield members[match_idx], probe

    def _similar(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidates])
        candidate_shingles = np.concatenate(candidates)
        is_common = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_common, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.min_percent * (
            len(shingles) + sizes - intersection_sizes
        )
