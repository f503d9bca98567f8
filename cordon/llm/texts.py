"""Text batches stored as one UTF-8 byte array, for word splitting and hashing without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cordon.llm.arrays import segment_ids, concat_ranges, span_hashes


@dataclass
class Texts:
    """A batch of texts in a contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = (column.fill_null("") if column.null_count else column).cast(
            pa.large_binary()
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def ascii_lower(self) -> "Texts":
        return Texts(
            self.data + _in_range(self.data, ord("A"), ord("Z")) * np.uint8(32),
            self.offsets,
        )

    def words(self) -> "Spans":
        """Split on ASCII whitespace and return the word spans."""
        return self.spans((self.data != 0x20) & ~_in_range(self.data, 0x09, 0x0D))

    def lines(self) -> "Spans":
        """Split on line feeds and return the spans of non-empty lines."""
        return self.spans(self.data != 0x0A)

    def spans(
        self, mask: np.ndarray, split_points: np.ndarray | None = None
    ) -> "Spans":
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries and before ``split_points``."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[self.offsets] = False
        if split_points is not None:
            is_continuation[split_points] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Spans:
    """Words or lines as byte ranges of ``data``. The spans of text ``i`` start at index ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first span index of each sliding window of ``width`` spans within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return segment_ids(counts), concat_ranges(self.offsets[:-1], counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def normalize_words(column: pa.Array) -> Spans:
    """Split texts into lowercase words, dropping punctuation. Each Chinese or Japanese character counts as a word."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    is_word_byte = (
        _in_range(data, ord("a"), ord("z"))
        | _in_range(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    first_two_bytes = (
        data[multibyte_starts].astype(np.uint16) << 8 | data[multibyte_starts + 1]
    )
    latin1_symbols = multibyte_starts[first_two_bytes <= 0xC2BF]
    # U+2000 to U+207F is general punctuation, U+3000 to U+303F ideographic punctuation.
    punctuation = multibyte_starts[
        _in_range(first_two_bytes, 0xE280, 0xE281) | (first_two_bytes == 0xE380)
    ]
    is_word_byte[latin1_symbols[:, None] + np.arange(2)] = False
    is_word_byte[punctuation[:, None] + np.arange(3)] = False
    ideographs = multibyte_starts[_in_range(first_two_bytes, 0xE381, 0xE9BF)]
    return texts.spans(is_word_byte, np.concatenate((ideographs, ideographs + 3)))


def _in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)
