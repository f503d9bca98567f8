"""Detect and redact credentials in plain text and in nested encodings."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from cordon.llm import decoding, frames

MAX_DECOMPRESSED_BYTES = 2**24
UNREADABLE = "unreadable"
_FINDING_SCHEMA = (
    "struct<kind: string, start: long, end: long, encodings: array<string>>"
)
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)


class SecretRule(NamedTuple):
    """A detection rule that finds leftmost non-overlapping matches of a regex valid in both Python and RE2.

    The secret is the ``value`` capture group if there is one, otherwise the whole match. Secrets shorter than
    ``min_length`` characters are ignored.
    """

    kind: str
    pattern: str
    min_length: int = 0


BASIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASIC_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?P<value>[\w\s+/=:,]+)",
        32,
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,}"),
    SecretRule("gitlab", r"glpat-[\w-]{20,}"),
    SecretRule("slack", r"xox[abeprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule(
        "authorization",
        r"[Aa]uthorization: *(?:Basic|Bearer) +(?P<value>[\w+/.=~-]+)",
        12,
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:(?P<value>[^\s/@]{1,128})@", 6),
)


class Finding(NamedTuple):
    """A match from ``start`` to ``end`` of the original text, in code points. ``value`` is the span of the secret."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]
    value: decoding.Span


def scan_secrets(
    df: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    budget: int = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end`` and ``encodings`` of each finding.

    Findings are ordered by start, then by rule. A finding in a decoded layer reports the span of its encoded form, and
    is dropped if a less deeply encoded finding has the same kind and span. A decompression bomb (larger than ``budget``
    bytes once decompressed, or too deeply nested) can't be fully scanned and is reported as ``unreadable``.

    Rows are scanned independently and other columns are preserved. Null or empty text has no findings.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row, text in _find_candidate_rows(texts, rules):
            findings[row] = [
                finding[:-1] for finding in find_secrets(text, rules, budget)
            ]
        return pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))

    return df.withColumn(
        "secrets",
        frames.text_udf(scan_batch, f"array<{_FINDING_SCHEMA}>")(
            frames.valid_utf8_text()
        ),
    )


def redact_secrets(
    df: DataFrame,
    mask: str = "[SECRET]",
    rules: Sequence[SecretRule] = RULES,
    budget: int = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Replace the secrets that ``scan_secrets`` detects with ``mask``, keeping the key name in assignments.

    All rows and columns are preserved. Texts without findings, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, text in _find_candidate_rows(texts, rules):
            if findings := find_secrets(text, rules, budget):
                redacted[row] = mask.join(
                    _split_around_spans(
                        text, sorted(finding.value for finding in findings)
                    )
                )
        return pa.array(redacted, pa.string())

    return df.withColumn(
        "text",
        coalesce(
            frames.text_udf(redact_batch, "string")(frames.valid_utf8_text()),
            col("text"),
        ),
    )


def find_secrets(
    text: str, rules: Sequence[SecretRule] = RULES, budget: int = MAX_DECOMPRESSED_BYTES
) -> list[Finding]:
    """Scan a single text and all of its decoded layers for secrets."""
    findings = {}
    for layer in decoding.decode_layers(text, budget):
        if not layer.complete:
            span = layer.original_span(0, len(layer.text))
            findings[span[0], len(rules), span[1]] = Finding(
                UNREADABLE, *span, layer.encodings, span
            )
        for rule_idx, rule in enumerate(rules):
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                value_span = match.span(
                    "value" if "value" in match.re.groupindex else 0
                )
                if value_span[1] - value_span[0] >= rule.min_length:
                    start, end = layer.original_span(*match.span())
                    finding = Finding(
                        rule.kind,
                        start,
                        end,
                        layer.encodings,
                        layer.original_span(*value_span),
                    )
                    findings.setdefault((start, rule_idx, end), finding)
    return [findings[key] for key in sorted(findings)]


def _find_candidate_rows(
    texts: pa.Array, rules: Sequence[SecretRule]
) -> Iterator[tuple[int, str]]:
    """Return the index and text of each row that matches any rule or encoding pattern, using a single regex pass."""
    encoding_patterns = [
        decoding.PERCENT_ESCAPE,
        decoding.UNICODE_ESCAPE,
        decoding.BASE64_RUN,
    ]
    patterns = [rule.pattern for rule in rules] + encoding_patterns
    has_match = pc.match_substring_regex(
        texts, "|".join(patterns).replace("(?P<value>", "(?:")
    )
    return zip(
        np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist(),
        texts.filter(has_match).to_pylist(),
    )


def _split_around_spans(text: str, spans: Sequence[decoding.Span]) -> Iterator[str]:
    """Yield the parts of ``text`` outside the sorted ``spans``, merging overlapping or adjacent spans."""
    prev_end = None
    for start, end in spans:
        if prev_end is None or start > prev_end:
            yield text[prev_end:start]
        prev_end = max(prev_end or 0, end)
    yield text[prev_end:]
