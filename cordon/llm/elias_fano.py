"""Elias-Fano encoding of non-decreasing integers, with vectorized random access and successor queries."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from cordon.llm import arrays

_PAGE_BITS = 9
_PAGE = 1 << _PAGE_BITS


@dataclass
class EliasFano:
    """A sequence of ``size`` integers up to ``u``, stored in about ``2 + log2(u / size)`` bits each.

    The ``low_bits`` least significant bits of each value are packed in ``lows``. The high bits are unary coded: the
    value at index ``i`` sets bit ``i + (value >> low_bits)`` of ``highs``. ``samples`` is a skip index holding the
    first value of each 512-value page, so only the pages that queries need are read and decoded.
    """

    size: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative integers below 2**56."""
        values = np.ascontiguousarray(values, "<i8")
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        lows = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        set_bits = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(set_bits[-1] + 1, bool)
        highs[set_bits] = True
        lows = np.concatenate(
            (np.packbits(lows, bitorder="little"), np.zeros(8, np.uint8))
        )
        return cls(
            len(values),
            low_bits,
            lows,
            np.packbits(highs, bitorder="little"),
            values[::_PAGE].copy(),
        )

    @classmethod
    def from_arrays(cls, stored: Mapping[str, np.ndarray], name: str) -> "EliasFano":
        size, low_bits = stored[f"{name}.shape"].tolist()
        return cls(
            size,
            low_bits,
            *(stored[f"{name}.{part}"] for part in ("lows", "highs", "samples")),
        )

    def to_arrays(self, name: str) -> dict[str, np.ndarray]:
        shape = np.array([self.size, self.low_bits])
        parts = {
            "shape": shape,
            "lows": self.lows,
            "highs": self.highs,
            "samples": self.samples,
        }
        return {f"{name}.{part}": values for part, values in parts.items()}

    def at(self, positions: np.ndarray) -> np.ndarray:
        pages = positions >> _PAGE_BITS
        page_mask = np.zeros(len(self.samples), bool)
        page_mask[pages] = True
        n_skipped = np.cumsum(~page_mask) << _PAGE_BITS
        return self._decode(page_mask)[positions - n_skipped[pages]]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and value of the first element >= each target, or ``size`` and -1 if there is none."""
        order = np.argsort(targets)
        targets = targets[order]
        next_pages = np.searchsorted(self.samples, targets)
        page_mask = np.zeros(len(self.samples), bool)
        page_mask[np.maximum(next_pages - 1, 0)] = page_mask[
            np.minimum(next_pages, len(page_mask) - 1)
        ] = True
        values = np.append(self._decode(page_mask), -1)
        indices = np.empty(len(targets), np.int64)
        indices[order] = np.searchsorted(values[:-1], targets)
        pages = np.append(np.flatnonzero(page_mask), len(page_mask))
        return (
            pages[indices >> _PAGE_BITS] << _PAGE_BITS | indices & (_PAGE - 1),
            values[indices],
        )

    def _decode(self, page_mask: np.ndarray) -> np.ndarray:
        """Decode the pages selected by ``page_mask``."""
        page_ranges = [
            (page, page + count)
            for page, count in zip(*arrays.find_runs(arrays.run_start_mask(page_mask)))
        ]
        decoded = [
            self._decode_pages(start, end)
            for start, end in page_ranges
            if page_mask[start]
        ]
        return np.concatenate([np.empty(0, np.int64), *decoded])

    def _decode_pages(self, start_page: int, end_page: int) -> np.ndarray:
        positions = np.arange(start_page * _PAGE, min(end_page * _PAGE, self.size))
        first_bit = self._first_bit(start_page)
        end_byte = (
            self._first_bit(end_page) // 8 + 1
            if end_page < len(self.samples)
            else len(self.highs)
        )
        bits = np.unpackbits(self.highs[first_bit // 8 : end_byte], bitorder="little")[
            first_bit % 8 :
        ]
        highs = (
            np.flatnonzero(bits.view(bool))[: len(positions)] + first_bit - positions
        )
        low_starts = positions * self.low_bits
        lows_int64 = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        return highs << self.low_bits | (
            lows_int64[low_starts >> 3] >> (low_starts & 7)
        ) & ((1 << self.low_bits) - 1)

    def _first_bit(self, page: int) -> int:
        return (int(self.samples[page]) >> self.low_bits) + int(page) * _PAGE
