"""An n-gram trie whose levels are encoded as Elias-Fano sequences.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Each level
stores the last word of each node, grouped by parent. ``pointers`` holds the start offset of each parent's children.
Words are stored relative to the last value before their parent's range, which makes each level one monotone sequence.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from cordon.llm import arrays
from cordon.llm.elias_fano import EliasFano

ZERO_CODE = 255
_DECADES = 16
# Codes are evenly spaced in the square root of -log10(p), so resolution is highest for probabilities near 1.
PROBABILITIES = np.append(10.0 ** (-_DECADES * np.linspace(0, 1, ZERO_CODE) ** 2), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise each positive probability to a one-byte index into ``PROBABILITIES``. Code 0 decodes to exactly 1."""
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1)) * (
        ZERO_CODE - 1
    )
    return np.rint(scaled).astype(np.uint8)


def build_levels(
    ngrams: Sequence[np.ndarray],
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Encode n-grams, given as one column of word ids per position, into trie levels. Duplicates are allowed.

    Returns the encoded arrays of all levels, each n-gram's leaf, and each leaf's first n-gram index and parent.
    """
    trie_arrays = {}
    nodes = np.zeros(len(ngrams[0]), np.int64)
    n_parents = 1
    for depth, column in enumerate(ngrams):
        words = column.astype(np.int64) + 1
        first_indices, children = arrays.distinct(nodes * (words.max() + 1) + words)
        parents = nodes[first_indices]
        words = words[first_indices]
        pointers = arrays.segment_offsets(np.bincount(parents, minlength=n_parents))
        bases = arrays.segment_offsets(words[pointers[1:] - 1])
        trie_arrays |= EliasFano.encode(pointers).to_arrays(f"pointers{depth}")
        trie_arrays |= EliasFano.encode(np.append(0, bases[parents] + words)).to_arrays(
            f"words{depth}"
        )
        nodes, n_parents = children, len(first_indices)
    return trie_arrays, nodes, first_indices, parents


def traverse_trie(
    trie_arrays: Mapping[str, np.ndarray], ngrams: Sequence[np.ndarray]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each level, the indices of the n-grams whose prefix is in the trie and the matching nodes."""
    active = np.arange(len(ngrams[0]))
    nodes = np.zeros(len(ngrams[0]), np.int64)
    levels = []
    for depth, column in enumerate(ngrams):
        pointers, words = (
            EliasFano.from_arrays(trie_arrays, f"{name}{depth}")
            for name in ("pointers", "words")
        )
        starts, ends = pointers.at(np.stack((nodes, nodes + 1)))
        # A leading 0 shifts the words by one, so the value at a range's start is the one just before the range.
        targets = words.at(starts) + column[active].astype(np.int64) + 1
        positions, values = words.successor(targets)
        found = np.flatnonzero((values == targets) & (positions <= ends))
        active = active[found]
        nodes = positions[found] - 1
        levels.append((active, nodes))
    return levels
