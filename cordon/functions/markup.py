"""Extraction of anchor hrefs from HTML documents."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

# Possessive quantifiers prevent backtracking, so long or unclosed markup takes linear time and constant stack space.
_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF = r"href(?=[\s/>=])"
# Elements whose content HTML parses as plain text.
_RAW_TEXT_TAGS = "script|style|title|textarea|xmp|iframe|noembed|noframes"

# The first alternative captures an anchor's href. The others consume contexts where anchor-like text would be a
# false positive: comments, raw text elements, the attributes of other tags, and declarations.
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            rf"a(?=[\s/])(?:[\s/]++|(?!{_HREF}){_ATTRIBUTE})*+({_HREF}{_VALUE}){_ATTRIBUTES}>",
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"({_RAW_TEXT_TAGS})(?=[\s/>]){_ATTRIBUTES}.*?(?:</\2(?=[\s/>])|\z)",
            rf"/?(?!\w++>)[a-z][^\s/>]*+{_ATTRIBUTES}",
            r"[!?/][^>]*+",
        ]
    )
)
_HREF_VALUE = r"""(?is)\Ahref\s*+=?\s*+(["']?+)(.*)\1\z"""

_CHAR_REFERENCE = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z0-9]++(?:;|(?!=)))"
_MAX_CODE_POINT = 0x10FFFF
_SURROGATES = (0xD800, 0xDFFF)
# HTML decodes numeric references to C1 control codes as the corresponding Windows-1252 characters.
_C1_CONTROLS = "".join(map(chr, range(128, 160)))
_WINDOWS_1252 = "".join(
    bytes([ord(control)]).decode("cp1252", "ignore") or control
    for control in _C1_CONTROLS
)


def extract_href_attributes(html: Column) -> Column:
    """Return the raw ``href=...`` attribute of every ``<a>`` element that has one, as an array in document order."""
    return array_remove(regexp_extract_all(html, lit(_MARKUP), 1), "")


def href_value(attribute: Column) -> Column:
    """Return the unquoted value of a raw href attribute, decoding entities such as ``&amp;`` but not trimming it."""
    value = regexp_extract(attribute, _HREF_VALUE, 2)
    decoded = array_join(
        transform(split(value, "(?=&)"), _decode_leading_char_reference), ""
    )
    return when(attribute.contains("&"), decoded).otherwise(value)


def _decode_leading_char_reference(piece: Column) -> Column:
    reference = regexp_extract(piece, _CHAR_REFERENCE, 1)
    named_entities = from_json(lit(json.dumps(html5)), "map<string,string>")
    character = when(
        reference.startswith("#"), _decode_numeric_reference(reference)
    ).when(reference != "", try_element_at(named_entities, reference))
    return coalesce(concat(character, substr(piece, length(reference) + 2)), piece)


def _decode_numeric_reference(reference: Column) -> Column:
    digits = regexp_extract(reference, "0*([0-9a-fA-F]+)", 1)
    decimal = when(lower(reference).startswith("#x"), conv(digits, 16, 10)).otherwise(
        digits
    )
    code_point = when(length(digits) <= len(str(_MAX_CODE_POINT)), decimal.cast("int"))
    is_valid = code_point.between(1, _MAX_CODE_POINT) & ~code_point.between(
        *_SURROGATES
    )
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return when(is_valid, translate(character, _C1_CONTROLS, _WINDOWS_1252)).otherwise(
        "�"
    )
