"""Shingle set sketches: fast similarity sketches to generate candidates, and parity bitmaps to prune them."""

import numpy as np
import pyarrow as pa

from cordon.llm import arrays
from cordon.llm.texts import Texts

_EMPTY_SENTINEL = np.uint64(2**64 - 1)
_MIN_BITMAP_BITS = 512


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct lowercased ``width``-word shingles. A shorter text has one, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes, one per shingle in each text's ``shingle_set``, and the set sizes."""
    words = Texts.of(texts).ascii_lower().words()
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    rows = arrays.segment_ids(counts)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    hashes = arrays.mix64(
        arrays.PolynomialHash(words.hashes()).of(starts, starts + widths[rows])
    )
    unique_idx = np.sort(arrays.distinct(hashes + rows.view(np.uint64))[0])
    return hashes[unique_idx], np.bincount(rows[unique_idx], minlength=len(counts))


def similarity_sketches(
    hashes: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute an ``n_bins``-value sketch per set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).

    In round ``i`` each element hashes to a bin and a value in ``[i, i + 1)``, and each bin keeps its minimum. The first
    ``n_bins`` rounds pick bins at random. Each later round targets its own fixed bin, so no bin stays empty. A set
    stops early once all its bins are filled, since later values are always larger. Two sketches match in a bin with
    probability equal to the Jaccard similarity of their sets, and the number of matches obeys Chernoff bounds.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY_SENTINEL)
    rows, n_rounds = arrays.segment_ids(sizes), 0
    while len(rows):
        # Few elements remain in later rounds, so batch several rounds per iteration.
        rounds = np.arange(
            n_rounds,
            min(n_rounds + 1 + n_rounds // 2, n_bins * (1 + (n_rounds >= n_bins))),
            dtype=np.uint64,
        )[:, None]
        round_hashes = arrays.mix64(hashes + arrays.mix64(rounds))
        bins = (
            ((round_hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_bins)) >> 32
            if n_rounds < n_bins
            else rounds - n_bins
        )
        flat_idx = rows * n_bins + bins.view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            flat_idx.ravel(),
            (rounds << 48 | round_hashes >> 16).ravel(),
        )
        has_empty_bin = (sketches.max(axis=1) == _EMPTY_SENTINEL)[rows]
        rows = rows[has_empty_bin]
        hashes = hashes[has_empty_bin]
        n_rounds = n_rounds + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal LSH bands and hash each to a 64-bit key. Keys differ across bands."""
    salted_hashes = arrays.mix64(sketches + arrays.mix64(np.arange(sketches.shape[1])))
    return salted_hashes.reshape(len(sketches), n_bands, -1).sum(axis=2).view(np.int64)


def parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set, sized at two to four bits per element. Each element flips one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of their sets' symmetric difference, so it can rule
    out dissimilar pairs. Lengths are powers of two, and XORing a bitmap's halves gives the set's half-length bitmap.
    """
    n_bits = np.int64(1) << np.frexp(np.maximum(2 * sizes, _MIN_BITMAP_BITS) - 1)[1]
    offsets = arrays.segment_offsets(n_bits)
    bit_idx = np.repeat(offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(n_bits - 1, sizes)
    )
    return arrays.to_binary_array(
        np.packbits(np.bincount(bit_idx, minlength=offsets[-1]).astype(np.uint8) & 1),
        n_bits // 8,
    )


def bitmap_matrix(bitmaps: Texts, rows: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the bitmaps at ``rows``, each XOR-folded to ``n_bytes``, as a matrix of 64-bit words."""
    sizes = bitmaps.sizes[rows]
    bitmap_words = bitmaps.data.view(np.uint64)[
        arrays.concat_ranges(bitmaps.offsets[rows] // 8, sizes // 8)
    ]
    return np.bitwise_xor.reduceat(
        bitmap_words.reshape(-1, n_bytes // 8),
        arrays.segment_offsets(sizes // n_bytes)[:-1],
    )
