"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019) over word shingles.

Each shingle is labelled with its occurrence index, so repeated shingles count separately. For each band, a hash
function selects the labelled shingles with the smallest hashes, and these are hashed in text order to form the band's
LSH bucket. Two texts share a bucket only if the same shingles are selected in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaybook.llm.arrays import RaggedArray
from quaybook.llm.words import Words, mix64, hash_sequences, hash_shingles

# Target number of hash values in memory at once. Longer texts are hashed for fewer bands per batch.
_HASH_BATCH_SIZE = 2**22


def hash_lowercase_words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    return Words.of(pc.utf8_lower(texts)).hashes()


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and LSH scheme for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    bands: int = 32
    # False negative rate for pairs exactly at the similarity threshold. It drops steeply above the threshold.
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.bands) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts must be positive"
            )

    @property
    def min_shared_buckets(self) -> int:
        """The number of buckets a candidate pair must share, set as high as `miss_rate` allows."""
        p = self.threshold**self.picks
        binomial_pmf = (
            comb(self.bands, k) * p**k * (1 - p) ** (self.bands - k)
            for k in range(self.bands)
        )
        return max(
            1,
            sum(
                cumulative_prob <= self.miss_rate
                for cumulative_prob in accumulate(binomial_pmf)
            ),
        )

    def labelled_shingles(self, word_hashes: RaggedArray) -> RaggedArray:
        """Hash each shingle together with its occurrence index within the same text."""
        shingles = hash_shingles(word_hashes, self.shingle_words)
        occurrences = shingles.holding(np.zeros(len(shingles.values), np.int64))
        for hashes, counts in zip(shingles, occurrences, strict=True):
            ordered = np.sort(hashes)
            if (ordered[1:] == ordered[:-1]).any():
                counts[np.argsort(hashes, kind="stable")] = np.arange(
                    len(hashes)
                ) - np.searchsorted(ordered, ordered)
        return shingles.holding(hash_sequences([occurrences.values, shingles.values]))

    def buckets(self, shingles: RaggedArray) -> RaggedArray:
        """Return one LSH bucket per band for each text. Texts without shingles get no buckets."""
        nonempty_rows = np.flatnonzero(shingles.sizes)
        multipliers = mix64(np.arange(self.bands)).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        signatures = np.zeros((len(nonempty_rows), self.bands, self.picks), np.uint64)
        for row, signature in zip(nonempty_rows.tolist(), signatures, strict=True):
            hashes = shingles[row]
            step = max(1, _HASH_BATCH_SIZE // len(hashes))
            for band in range(0, self.bands, step):
                min_indices = self._least_places(
                    multipliers[band : band + step] * hashes.astype(np.uint32)
                )
                signature[band : band + step, : min_indices.shape[1]] = hashes[
                    min_indices
                ]
        band_ids = np.tile(np.arange(self.bands), len(nonempty_rows))
        buckets = hash_sequences(
            [band_ids, *signatures.reshape(-1, self.picks).T]
        ).view(np.int64)
        return RaggedArray(
            buckets,
            self.bands * np.searchsorted(nonempty_rows, np.arange(len(shingles) + 1)),
        )

    def _least_places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the `picks` smallest values in each row. Modifies `hashes` in place."""
        rows = np.arange(len(hashes))
        indices = np.empty((len(hashes), min(self.picks, hashes.shape[1])), np.int64)
        for rank in range(indices.shape[1]):
            indices[:, rank] = hashes.argmin(axis=1)
            hashes[rows, indices[:, rank]] = 2**32 - 1
        return np.sort(indices, axis=1)
