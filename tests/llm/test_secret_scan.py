"""Tests for secret detection in plaintext and under nested encodings. All credentials used here are fake."""

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from cordon.llm import decoding
from cordon.llm.secret_scan import (
    UNREADABLE,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

SECRET = 'Password = "Made+Up/Value_42"'
ACCESS_KEY = "AKIA" + "MADEUP0123456789"


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODERS = {
    ("url",): lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    ("unicode",): lambda text: "".join(
        f"\\u{ord(character):04x}" for character in text
    ),
    ("base64",): lambda text: b64(text.encode()),
    ("hex",): lambda text: text.encode().hex().upper(),
    ("base64", "gzip"): lambda text: b64(gzip.compress(text.encode(), mtime=0)),
    ("base64", "zlib"): lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    ("base64", "bzip2"): lambda text: base64.encodebytes(bz2.compress(text.encode()))
    .decode()
    .strip(),
    ("base64", "zstd", "xz"): lambda text: b64(
        zstandard.compress(lzma.compress(text.encode(), preset=0))
    ),
}
TEXT_FRAGMENTS = [
    SECRET,
    ACCESS_KEY,
    ACCESS_KEY[:17],
    "token:short",
    "API_KEY'= '",
    "apikey:",
    "toKen=abcdefghijkl",
    "secret=",
    " ",
    "0123456789abcde",
    "f",
    "é🙂",
    "\n",
    "%",
    "%41",
    "\\u00",
    "\\ud800",
    "&#65;",
    "&amp;",
    "\u200b",
    "H4sI",
    "eJw",
    "=",
]


def reference_findings(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        (*match.span(), 0)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    findings += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    findings += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    findings.sort(key=lambda finding: finding[::2])
    return [
        (("assign", "access", "hex")[kind], start, end) for start, end, kind in findings
    ]


@settings(deadline=None, max_examples=80)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=3))
def test_detects_secret_under_nested_encodings(layers):
    encoded = ACCESS_KEY
    for encodings in reversed(layers):
        encoded = ENCODERS[encodings](encoded)
    findings = [
        finding[:4]
        for finding in find_secrets(f"é🙂 {encoded} end")
        if finding.kind == "access"
    ]
    assert findings == [("access", 3, 3 + len(encoded), sum(layers, ()))]


@pytest.mark.parametrize(
    "before, encoded, after",
    [
        ("a%20b?", "token%253Dabcdefghijk%2541", "&x=%C3%A9"),
        ("&lt; ", "ｔｏｋｅｎ\u200b=abc\u00addefghijk&#x6c;", " &gt;"),
        (
            "id/" + b64(b"some text "[:9] + b"   "),
            b64(f"{ACCESS_KEY}X".encode()),
            b64(b" and more"),
        ),
    ],
)
def test_span_maps_to_exact_offsets_in_encoded_text(before, encoded, after):
    (finding,) = find_secrets(before + encoded + after)
    assert (finding.start, finding.end) == (len(before), len(before + encoded))


def test_decoding_terminates_on_cycle(monkeypatch):
    blob = b64(b"\x1f\x8b\x08 unpacks to itself")
    monkeypatch.setattr(
        decoding, "_FORMATS", (("gzip", (b"\x1f\x8b",), lambda *_: blob.encode()),)
    )
    assert [layer.text for layer in decoding.decode_layers(blob, budget=10**9)] == [
        blob,
        blob,
    ]


def test_reports_decompression_bombs_and_ignores_corrupt_data():
    compressed = gzip.compress(b" " * 10**6 + SECRET.encode())
    assert [finding.kind for finding in find_secrets(b64(compressed))] == ["assign"]
    assert [
        finding.kind for finding in find_secrets(b64(compressed), budget=10**5)
    ] == [UNREADABLE]
    assert [
        finding.kind for finding in find_secrets("&" + "amp;" * 25_000, budget=10**5)
    ] == [UNREADABLE]
    assert find_secrets(b64(compressed[:3] + b"\xff" * 40)) == []


def test_spark_scan_matches_reference_for_every_document(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id % 14)))
        for doc_id in range(1500)
    ] + make_edge_case_rows()
    rows += [(None, encode(SECRET)) for encode in ENCODERS.values()] + [
        (7, f"{TextGenerator(1).text(200_000)} {SECRET}")
    ]
    scanned = scan_secrets(
        with_conflicting_columns(make_docs_df(spark, rows), "secrets")
    ).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        assert [
            tuple(finding)[:3] for finding in row.secrets if not finding.encodings
        ] == reference_findings(row.text or "")
        assert to_multiset(row.secrets) == to_multiset(
            finding[:4] for finding in find_secrets(row.text or "")
        )


def test_redaction_masks_only_secret_values(spark):
    expected_by_text = {
        f"a {SECRET} b": 'a Password = "[SECRET]" b',
        f"token={'ab12' * 10} {b64(SECRET[:-1].encode())}": "token=[SECRET] UGFzc3dvcmQgPSAi[SECRET]",
        f"{ACCESS_KEY} at db://me:madeup123@host": "[SECRET] at db://me:[SECRET]@host",
    }
    expected_by_text |= dict.fromkeys(("a" * 60, "a" * 500), "[SECRET]")
    rows = [(0, text) for text in expected_by_text] + make_edge_case_rows()
    docs = with_conflicting_columns(make_docs_df(spark, rows))
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert to_multiset(redacted_df.select("doc_id", "text").collect()) == to_multiset(
        (doc_id, expected_by_text.get(text, text)) for doc_id, text in rows
    )
    assert (
        redact_secrets(make_docs_df(spark, [])).collect()
        == scan_secrets(make_docs_df(spark, [])).collect()
        == []
    )
