"""Document fingerprinting with b-bit one-permutation MinHash.

Each shingle is hashed once. Part of the hash selects a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, 2012). Each empty bin follows its own probe sequence, which is the same for all
texts, and copies from the first non-empty bin (Shrivastava, "Optimal densification", 2017). The
probability that two texts match in a bin then equals the Jaccard similarity of their shingle sets.
Only the low bits of each bin are stored, and ``estimate_jaccard`` corrects for the resulting random
collisions (Li and König, 2010).

A fingerprint depends only on its text, so computing it requires no shuffle, and fingerprints are
comparable across corpora and runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.llm import arrays

_FINGERPRINT_TYPE = pa.list_(pa.int64())
# The bins x bins lookup table takes 4 MB at this size. Schemes with more bins do not use it.
_MOST_TABLED_BINS = 1024


@dataclass(frozen=True)
class FingerprintScheme:
    """MinHash parameters. Fingerprints are comparable only if they use the same scheme.

    Shingles are n-grams of ``shingle_words`` lowercased words, split on ASCII whitespace. A shorter
    text forms a single shingle. By default a fingerprint takes 128 bytes, and the standard error of
    the Jaccard estimate is under 0.04 for texts with more shingles than bins.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16, 32) or self.bins * self.bits % 64:
            raise ValueError(
                "The bits must be a power of two up to 32, and fill 64-bit words"
            )
        if min(self.bins, self.shingle_words) < 1 or self.seed < 0:
            raise ValueError(
                "Bins and shingle words must be positive, and the seed not negative"
            )

    def minima(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum shingle hash per text and bin, and a mask of the non-empty bins."""
        hashes, offsets = arrays.hash_words(pc.utf8_lower(texts))
        pad_lengths = np.maximum(self.shingle_words - np.diff(offsets), 0)
        padded = np.insert(hashes, np.repeat(offsets[1:], pad_lengths), 0)
        offsets = offsets + arrays.lengths_to_offsets(pad_lengths)
        rows, _, shingle_hashes = arrays.hash_windows(
            padded, offsets, self.shingle_words
        )

        permuted = arrays.mix_hashes(shingle_hashes + np.uint64(self.seed))
        flat_indices = rows * self.bins + self._bin_of(permuted)
        min_hashes = np.full(len(texts) * self.bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, flat_indices, permuted)
        filled = np.zeros(len(min_hashes), bool)
        filled[flat_indices] = True
        return min_hashes.reshape(-1, self.bins), filled.reshape(-1, self.bins)

    def probes(self, attempt: int) -> np.ndarray:
        """Return the donor bin that each bin probes on the given attempt."""
        probe_ids = np.arange(
            attempt * self.bins, (attempt + 1) * self.bins, dtype=np.uint64
        )
        return self._bin_of(
            arrays.mix_hashes(arrays.mix_hashes(probe_ids) + np.uint64(self.seed))
        )

    def densified(self, least: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Return the minimum hashes with each empty bin copied from an originally non-empty one.

        The fewer bins a text fills, the more probes its empty bins need, so short texts use a
        precomputed lookup table instead.
        """
        use_lookup = (4 * filled.sum(axis=1) < self.bins) & (
            self.bins <= _MOST_TABLED_BINS
        )
        dense = least.copy()
        if use_lookup.any():
            dense[use_lookup] = np.take_along_axis(
                least[use_lookup], self._donors(filled[use_lookup]), axis=1
            )
        empty = np.flatnonzero(~filled & ~use_lookup[:, None])
        dense, filled = dense.ravel(), filled.ravel()
        bins, attempts = empty % self.bins, count()
        while len(empty):
            donors = empty - bins + self.probes(next(attempts))[bins]
            found = filled[donors]
            dense[empty[found]] = dense[donors[found]]
            empty, bins = empty[~found], bins[~found]
        return dense.reshape(least.shape)

    def packed(self, dense: np.ndarray) -> np.ndarray:
        """Pack the low bits of every bin into 64-bit words.

        The bin index is mixed into the hash first. Otherwise all bins copied from the same hash
        would collide together, and unrelated short texts would often look identical.
        """
        low_bits = arrays.mix_hashes(dense + np.arange(self.bins, dtype=np.uint64)) & (
            2**self.bits - 1
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        words = low_bits.reshape(len(dense), -1, len(shifts)) << shifts
        return np.bitwise_or.reduce(words, axis=2).view(np.int64)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text, hashing duplicate texts only once."""
        encoded = texts.fill_null("").dictionary_encode()
        chunks = [pa.array([], _FINGERPRINT_TYPE)]
        for batch in arrays.slices(
            [pa.record_batch({"text": encoded.dictionary})], "text"
        ):
            words = self.packed(self.densified(*self.minima(batch["text"])))
            offsets = np.arange(len(words) + 1) * words.shape[1]
            chunks.append(pa.ListArray.from_arrays(offsets, words.ravel()))
        return pa.concat_arrays(chunks).take(encoded.indices)

    def _donors(self, filled: np.ndarray) -> np.ndarray:
        """Return the first non-empty bin probed for each text and bin, which may be itself."""
        ranks = _build_densification_ranks(self)
        return (
            np.stack([ranks[row_mask].min(axis=0) for row_mask in filled]) % self.bins
        )

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)


@lru_cache(maxsize=4)
def _build_densification_ranks(scheme: FingerprintScheme) -> np.ndarray:
    """Build a [donor, target bin] lookup table of ``probes to reach the donor * bins + donor``."""
    bins = np.arange(scheme.bins)
    probe_counts = np.full((scheme.bins, scheme.bins), -1, np.int32)
    probe_counts[bins, bins] = 0
    remaining = probe_counts.size - scheme.bins
    attempt = 0
    while remaining:
        donors = scheme.probes(attempt)
        is_new = probe_counts[donors, bins] < 0
        attempt += 1
        probe_counts[donors[is_new], bins[is_new]] = attempt
        remaining -= np.count_nonzero(is_new)
    return probe_counts * scheme.bins + bins[:, None].astype(np.int32)


def compute_fingerprints(
    *texts: Column | str, scheme: FingerprintScheme = FingerprintScheme()
) -> Column:
    """Return an array with one fingerprint (an array of 64-bit words) per text column.

    Long texts are not truncated. Texts that differ only in case and whitespace have the same
    fingerprint, as do all texts without words, including nulls.
    """

    @F.arrow_udf("array<array<long>>")
    def fingerprint_udf(text_lists: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(pc.list_value_length(text_lists).to_numpy())
        return pa.ListArray.from_arrays(offsets, scheme.of_texts(text_lists.flatten()))

    return fingerprint_udf(F.array(*texts))


def fingerprint_documents(
    docs: DataFrame, scheme: FingerprintScheme = FingerprintScheme()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids."""
    return docs.select(
        "doc_id", compute_fingerprints("text", scheme=scheme)[0].alias("fingerprint")
    )


def estimate_jaccard(
    first: Column | str,
    second: Column | str,
    scheme: FingerprintScheme = FingerprintScheme(),
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints, or null if either is null."""
    lowest_bits = sum(1 << shift for shift in range(0, 64, scheme.bits))
    mask = int(np.uint64(lowest_bits).view(np.int64))

    def count_mismatched_bins(left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        shifted = (
            F.shiftrightunsigned(diff_bits, shift) for shift in range(scheme.bits)
        )
        return F.bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
        )

    mismatches = F.aggregate(
        F.zip_with(first, second, count_mismatched_bins), F.lit(0), lambda a, b: a + b
    )
    # Expected mismatches for unrelated texts, which still collide in some bins by chance.
    expected = scheme.bins * (1 - 2.0**-scheme.bits)
    estimate = F.greatest(1 - mismatches / expected, F.lit(0.0))
    return F.when(F.isnotnull(first) & F.isnotnull(second), estimate)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))
