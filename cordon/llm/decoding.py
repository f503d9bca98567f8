"""Recursively decode text containing escapes, base64, hexadecimal and compressed data, nested to any depth."""

import base64
import bz2
import html
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import xxhash
import zstandard

# These patterns are valid in both Python and RE2, so they can also prefilter the texts that need decoding.
PERCENT_ESCAPE = r"%[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|%[0-7][0-9A-Fa-f]"
UNICODE_ESCAPE = (
    r"\\(?:u\{[0-9A-Fa-f]{1,6}\}|u[0-9A-Fa-f]{4}|U00[01][0-9A-Fa-f]{5}|x[0-9A-Fa-f]{2}|[/\\\x22\x27nrt])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    "|[\uff01-\uff5e\u00a0\u00ad\u200b-\u200d\u2060\ufeff]"
)
BASE64_RUN = r"[A-Za-z0-9+/_-]{20}"

_PERCENT = re.compile(PERCENT_ESCAPE)
_UNICODE = re.compile(UNICODE_ESCAPE)
_BASE64 = re.compile(
    r"(?<![\w+/-])[\w+/-]{20,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII
)
_HEX = re.compile(r"[0-9A-Fa-f]{32,}")
_NOT_TEXT = re.compile("[\x00-\x08\x0e-\x1f\udc80-\udcff]")
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "\r\n=")
_SHORT_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_DECOMPRESSOR_BYTES = 2**27
_MAX_LAYER_EXPANSION = 32

Span = tuple[int, int]


@dataclass
class Layer:
    """Decoded ``text`` and its ``encodings``, outermost first. ``to_parent`` maps a span to the parent layer.

    ``complete`` is false if the layer exceeded a size limit and could not be fully decoded.
    """

    text: str
    encodings: tuple[str, ...] = ()
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None
    complete: bool = True

    def original_span(self, start: int, end: int) -> Span:
        """Return the span of the original text that encodes ``text[start:end]``."""
        layer = self
        while layer.parent is not None:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end

    def inner(
        self, text: str, to_parent: Callable[[int, int], Span], *encodings: str
    ) -> "Layer":
        return Layer(text, (*self.encodings, *encodings), self, to_parent)


def decode_layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the original text and every decoded layer, breadth first, until no decoder produces a new one.

    Layers are deduplicated by content and original span, which eliminates cycles and redundant decoding paths.
    Total decompressed output is limited to ``budget`` bytes, and the combined size of all layers to
    ``2 * budget + 32 * len(text)``. A layer that exceeds either limit is marked incomplete.
    """
    inflater = _Inflater(budget)
    queue = deque([Layer(text)])
    seen = set()
    remaining_chars = _MAX_LAYER_EXPANSION * len(text) + 2 * budget
    while queue:
        layer = queue.popleft()
        remaining_chars -= len(layer.text)
        layer.complete &= remaining_chars >= 0
        yield layer
        for child in (
            (*_unescape_layer(layer), *_decode_binary_runs(layer, inflater))
            if layer.complete
            else ()
        ):
            digest = xxhash.xxh3_128_digest(child.text.encode(errors="surrogatepass"))
            dedup_key = (digest, child.original_span(0, len(child.text)))
            if dedup_key not in seen:
                seen.add(dedup_key)
                queue.append(child)


def _unescape_layer(layer: Layer) -> Iterator[Layer]:
    """Decode one level of percent escapes or, if there are none, one level of Unicode escapes."""
    for name, pattern, decode in (
        ("url", _PERCENT, _decode_percent_escape),
        ("unicode", _UNICODE, _decode_unicode_escape),
    ):
        parts = []
        child_offsets = [0]
        parent_offsets = [0]
        for match in pattern.finditer(layer.text):
            if (decoded := decode(match[0])) != match[0]:
                parts += [layer.text[parent_offsets[-1] : match.start()], decoded]
                start = child_offsets[-1] + len(parts[-2])
                child_offsets += [start, start + len(decoded)]
                parent_offsets += match.span()
        if parts:
            text = "".join(parts) + layer.text[parent_offsets[-1] :]
            yield layer.inner(
                text, _build_span_mapper(child_offsets, parent_offsets), name
            )
            return


def _build_span_mapper(
    child_offsets: list[int], parent_offsets: list[int]
) -> Callable[[int, int], Span]:
    """Build a child-to-parent span mapper. Even segments are verbatim; odd ones are escapes, mapped as a whole."""

    def to_parent(start: int, end: int) -> Span:
        first = bisect_right(child_offsets, start) - 1
        last = bisect_right(child_offsets, end - 1) - 1
        parent_start = parent_offsets[first] + (
            0 if first % 2 else start - child_offsets[first]
        )
        return parent_start, (
            parent_offsets[last + 1]
            if last % 2
            else parent_offsets[last] + end - child_offsets[last]
        )

    return to_parent


def _decode_percent_escape(escape: str) -> str:
    return bytes.fromhex(escape.replace("%", "")).decode(errors="replace")


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return (
            ""
            if unicodedata.category(escape) == "Cf"
            else unicodedata.normalize("NFKC", escape)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if len(escape) == 2:
        return _SHORT_ESCAPES.get(escape[1], escape[1])
    return chr(min(int(escape[2:].strip("{}"), 16), 0x10FFFF))


def _decode_binary_runs(layer: Layer, inflater: "_Inflater") -> Iterator[Layer]:
    """Decode base64 and hex runs. Every alignment is tried, since a run may start with unrelated characters."""
    for run in _BASE64.finditer(layer.text):
        digits = run[0].translate(_STANDARD_ALPHABET)
        for offset in range(4):
            aligned = digits[offset : len(digits) - ((len(digits) - offset) % 4 == 1)]
            data = base64.b64decode(aligned + "=" * (-len(aligned) % 4))
            yield from _layers_from_bytes(
                layer, data, (run.start() + offset, run.end()), "base64", 6, inflater
            )
        for hex_run in _HEX.finditer(layer.text, *run.span()):
            for offset in range(2):
                data = bytes.fromhex(
                    hex_run[0][offset : offset + (len(hex_run[0]) - offset) // 2 * 2]
                )
                yield from _layers_from_bytes(
                    layer,
                    data,
                    (hex_run.start() + offset, hex_run.end()),
                    "hex",
                    4,
                    inflater,
                )


def _layers_from_bytes(
    layer: Layer,
    data: bytes,
    run: Span,
    name: str,
    digit_bits: int,
    inflater: "_Inflater",
) -> Iterator[Layer]:
    """Yield a layer if the bytes are compressed or look like text. Decompressed spans map to the entire run."""
    data, formats, complete = inflater.inflate(data)
    text = data.decode(errors="surrogateescape")
    if formats:
        yield Layer(
            text, (*layer.encodings, name, *formats), layer, lambda *_: run, complete
        )
    elif 8 * len(_NOT_TEXT.findall(text)) <= len(text):
        line_breaks = sum(layer.text.count(char, *run) for char in "\r\n")
        extra_bytes = len(data) - len(text)

        def to_parent(start: int, end: int) -> Span:
            """Map a span to the parent. Exact for single-line ASCII; otherwise the end is extended conservatively."""
            last_digit = -(-8 * (end + extra_bytes) // digit_bits) + line_breaks
            return run[0] + 8 * start // digit_bits, (
                run[1] if end == len(text) else min(run[0] + last_digit, run[1])
            )

        yield layer.inner(text, to_parent, name)


def _decompress_xz(data: bytes, limit: int) -> bytes:
    return lzma.LZMADecompressor(memlimit=_DECOMPRESSOR_BYTES).decompress(data, limit)


def _decompress_zstd(data: bytes, limit: int) -> bytes:
    return (
        zstandard.ZstdDecompressor(max_window_size=_DECOMPRESSOR_BYTES)
        .stream_reader(io.BytesIO(data))
        .read(limit)
    )


# Each entry is (format name, magic bytes, decompression function with an output size limit).
_FORMATS = (
    (
        "gzip",
        (b"\x1f\x8b\x08",),
        lambda data, limit: zlib.decompressobj(31).decompress(data, limit),
    ),
    (
        "zlib",
        (b"x\x01", b"x^", b"x\x9c", b"x\xda"),
        lambda data, limit: zlib.decompressobj().decompress(data, limit),
    ),
    (
        "bzip2",
        (b"BZh",),
        lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    ),
    ("xz", (b"\xfd7zXZ",), _decompress_xz),
    ("zstd", (b"\x28\xb5\x2f\xfd",), _decompress_zstd),
)
_MAGIC_BYTES = tuple(magic for _, magics, _ in _FORMATS for magic in magics)


class _Inflater:
    """Decompresses the payloads of one document within a shared byte budget."""

    def __init__(self, budget: int):
        self._left = budget

    def inflate(self, data: bytes) -> tuple[bytes, list[str], bool]:
        """Return the innermost bytes, their formats, and whether they fit the budget. Corrupt data is left as is."""
        formats, seen = [], set()
        while data.startswith(_MAGIC_BYTES) and data not in seen:
            seen.add(data)
            name, _, decompress = next(
                entry for entry in _FORMATS if data.startswith(entry[1])
            )
            try:
                data = decompress(data, self._left + 1)
            except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
                break
            formats.append(name)
            complete, self._left = len(data) <= self._left, max(
                self._left - len(data), 0
            )
            if not complete:
                return data, formats, False
        return data, formats, True
