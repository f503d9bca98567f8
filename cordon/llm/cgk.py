"""Locality-sensitive hashing for edit distance: CGK random walks followed by bit sampling.

A walk (Chakraborty, Goldenberg and Koucký, 2016) emits the symbol at its pointer on every step, and advances
only if a random bit for that step and symbol is 1. Walks over two similar sequences diverge at an edit and later
resynchronize, so the embeddings have a small Hamming distance. An LSH key hashes a few positions of one embedding.
"""

from dataclasses import dataclass

import numpy as np

from cordon.llm.arrays import mix64

MAX_WALKS = 512
_KEYS_PER_WALK = 4
_SAMPLES_PER_KEY = 4
_TRIALS = 400


@dataclass
class WalkHasher:
    """CGK hasher. ``multipliers[step, walk]`` generate the random bits; ``samples[walk, key]`` lists a key's steps."""

    multipliers: np.ndarray
    samples: np.ndarray

    @classmethod
    def create(cls, width: int, n_walks: int, seed: int) -> "WalkHasher":
        """Build a hasher with two steps per symbol, a walk's average. Each key samples one step from every quarter."""
        rng = np.random.default_rng([seed, width])
        n_steps = 2 * width
        positions = np.arange(_SAMPLES_PER_KEY) + rng.random(
            (n_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        )
        multipliers = rng.integers(
            0, 2**32, (n_steps, n_walks), np.uint32
        ) | np.uint32(1)
        return cls(
            multipliers, (positions * n_steps / _SAMPLES_PER_KEY).astype(np.int64)
        )

    @classmethod
    def for_recall(
        cls, width: int, n_edits: int, recall: float, seed: int
    ) -> "WalkHasher":
        """Build a hasher with roughly the fewest walks needed to reach ``recall`` on randomly edited sequences."""
        originals, edited = _generate_trial_pairs(
            width, n_edits, np.random.default_rng([seed, width, n_edits])
        )
        n_walks = 1
        while n_walks <= MAX_WALKS:
            hasher = cls.create(width, n_walks, seed)
            if (hasher.keys(originals) == hasher.keys(edited)).any(
                axis=0
            ).mean() >= recall:
                return hasher
            n_walks += (n_walks + 1) // 2
        raise ValueError(
            f"{MAX_WALKS} walks don't reach a recall of {recall} at {n_edits} edits in {width} words."
        )

    @property
    def n_keys(self) -> int:
        return len(self.samples) * _KEYS_PER_WALK

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the embeddings of rows of 32-bit symbols, indexed ``[step, walk, window]`` and padded with zeros."""
        n_steps, n_walks = self.multipliers.shape
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(
            np.arange(len(windows)) * (windows.shape[1] + 1), (n_walks, 1)
        )
        embeddings = np.empty((n_steps, n_walks, len(windows)), np.uint32)
        for symbols, multipliers in zip(embeddings, self.multipliers):
            padded.take(pointers, out=symbols, mode="clip")
            pointers += (symbols * multipliers[:, None]) >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return 64-bit LSH keys indexed ``[key, window]``, salted so that keys at different indices don't collide."""
        embeddings = self.embed(windows)
        walk_ids = np.arange(len(self.samples))[:, None]
        keys = mix64(np.arange(self.n_keys))[:, None]
        for steps in np.moveaxis(self.samples, 2, 0):
            keys = (
                keys + embeddings[steps, walk_ids].reshape(self.n_keys, -1)
            ) * np.uint64(0xD1342543DE82EF95)
        return keys


def _generate_trial_pairs(
    width: int, n_edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random windows and same-width copies with random substitutions, insertions and deletions."""
    originals = rng.integers(1, 2**32, (_TRIALS, width + n_edits), np.uint32)
    edited = originals.tolist()
    for symbols in edited:
        for pos, edit_type in zip(
            rng.integers(0, width, n_edits), rng.integers(0, 3, n_edits)
        ):
            symbols[pos : pos + (edit_type != 1)] = rng.integers(
                1, 2**32, int(edit_type != 2)
            ).tolist()
    return originals[:, :width], np.array(
        [symbols[:width] for symbols in edited], np.uint32
    )


def find_best_match(pattern: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the first slice of ``text`` with minimum edit distance to ``pattern``."""
    # Each cell encodes distance * scale + start, so a single minimum tracks both.
    scale = len(text) + 1
    row = np.arange(scale)
    insertion_costs = np.arange(scale) * scale
    for symbol in pattern:
        next_row = row + scale
        np.minimum(next_row[1:], row[:-1] + (text != symbol) * scale, out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(np.argmin(row // scale))
    return *divmod(int(row[end]), scale), end
