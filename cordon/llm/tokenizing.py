"""Batch tokenization using a ``tokenizers`` file, with a cache so that each distinct word is encoded only once."""

import json
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cordon.llm import arrays
from cordon.llm.texts import Spans, Texts

_REMEMBERED_IDS = 2**23
_WORDS_PER_CALL = 2**10
_PER_CHARACTER_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class CachingEncoder:
    """Encodes texts without adding special tokens. Broadcast it so that each worker reuses its cache across tasks.

    A tokenizer that discards whitespace gives a word the same ids regardless of context, so results are cached per
    word, up to a fixed number of ids. Other tokenizers encode full texts without caching.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.by_word = _discards_whitespace(json.loads(self._definition))
        self._tokenizer = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        if not self.by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return np.concatenate(
                [np.array(enc.ids, np.uint32) for enc in encodings]
            ), np.array(list(map(len, encodings)))
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        words = Texts.of(texts).words()
        hashes = words.hashes()
        unique_idx, inverse = arrays.distinct(hashes)
        uncached_idx = np.delete(
            unique_idx, arrays.find_in_sorted(self._hashes, hashes[unique_idx])[0]
        )
        self._learn(words, uncached_idx, hashes[uncached_idx])
        cache_idx = np.searchsorted(self._hashes, hashes[unique_idx])
        starts = self._starts[cache_idx][inverse]
        counts = self._counts[cache_idx][inverse].astype(np.int64)
        return np.asarray(self._ids)[
            arrays.concat_ranges(starts, counts)
        ], arrays.segment_sums(counts, words.counts)

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), array("I")
        self._starts, self._counts = np.empty(0, np.uint32), np.empty(0, np.uint32)

    def _learn(self, words: Spans, indices: np.ndarray, hashes: np.ndarray) -> None:
        data = words.data.tobytes()
        new_words = [
            data[start:end].decode()
            for start, end in zip(
                words.starts[indices].tolist(), words.ends[indices].tolist()
            )
        ]
        cache_offset = len(self._ids)
        counts = [np.empty(0, np.int64)]
        for batch_start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = new_words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            self._ids.fromlist(encoding.ids)
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        counts = np.concatenate(counts)
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._starts = np.insert(
            self._starts, insert_idx, cache_offset + arrays.segment_offsets(counts)[:-1]
        )
        self._hashes, self._counts = np.insert(
            self._hashes, insert_idx, hashes
        ), np.insert(self._counts, insert_idx, counts)


def _discards_whitespace(config: dict) -> bool:
    """Check whether the tokenizer first splits on whitespace and drops it, with no earlier step matching across it."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_split = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    return (
        all(
            step["type"] in _PER_CHARACTER_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and (
            first_split == _WORD_SPLIT_PRETOKENIZER
            or first_split.get("type") in ("Whitespace", "WhitespaceSplit")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
