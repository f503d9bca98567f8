"""Licence detection using ordered signature rules, implemented with built-in Spark functions and no shuffle."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from cordon.llm import frames
from cordon.llm.license_signatures import PHRASES, SIGNATURES, Signature
from cordon.operators.rows import with_column_once

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULES_SCHEMA = "array<struct<label: string, keywords: array<string>, pattern: string, priority: int, confidence: double>>"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched ``phrases`` and the unsuppressed ``detections`` for each row.

    A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased. Both arrays are
    sorted by position, and each entry has ``start`` and ``end`` (exclusive) word offsets, a ``label`` and a
    ``confidence``. A signature is only evaluated on texts that contain all its keywords. A match is suppressed by any
    overlapping match of higher priority, or by a match of the same priority that contains it; ties go to the earlier
    rule. Phrases are never suppressed.

    Rows are scanned independently, so ids may be null or duplicated. Other columns are dropped. A null or empty text
    yields zero words and empty arrays.
    """
    phrase_rules = [
        Signature(label, (max(phrase.split(), key=len),), phrase, 0, 0.5)
        for phrase, label in phrases.items()
    ]
    df = frames.select_id_and_text(docs).withColumn(
        "n_words", regexp_count("text", lit(f"[^{_SEPARATORS}]+"))
    )
    df = with_column_once(df, "folded", lower("text"))
    df = with_column_once(
        df,
        "words",
        when(
            _passes_keyword_prefilter([*phrase_rules, *signatures]), _normalize_text()
        ).otherwise(""),
    )
    df = with_column_once(df, "phrases", _find_matches(phrase_rules))
    df = with_column_once(df, "matches", _find_matches(signatures))
    df = with_column_once(df, "reach", _max_overlap_distance())
    df = with_column_once(df, "detections", _drop_suppressed_matches())
    detection_columns = [
        _to_detections(name).alias(name) for name in ("phrases", "detections")
    ]
    return df.select("doc_id", col("n_words").cast("long"), *detection_columns)


def _passes_keyword_prefilter(signatures: Sequence[Signature]) -> Column:
    """Check whether the raw text contains the longest word of any rule's first keyword. This rules out most texts."""
    terms = {max(signature.keywords[0].split(), key=len) for signature in signatures}
    minimal_terms = sorted(
        term for term in terms if not any(other in term for other in terms - {term})
    )
    return reduce(
        or_, [col("folded").contains(term) for term in minimal_terms], lit(False)
    )


def _normalize_text() -> Column:
    """Return the lower-cased words, separated and surrounded by single spaces."""
    padded = concat(lit(" "), col("text"), lit(" "))
    return translate(
        regexp_replace(padded, f"[{_SEPARATORS}]+", " "),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def _find_matches(signatures: Sequence[Signature]) -> Column:
    """Return the matches of all rules whose keywords are present, sorted by start, descending length and rule index."""
    whole_word_rules = [
        {**rule._asdict(), "pattern": f" ((?:{rule.pattern}))(?= )"}
        for rule in signatures
    ]
    rules = from_json(lit(json.dumps(whole_word_rules)), _RULES_SCHEMA)
    rules = F.slice(rules, 1, when(col("words") == "", 0).otherwise(len(signatures)))
    candidate_rules = F.filter(
        rules,
        lambda rule: forall(
            rule.keywords, lambda keyword: F.contains("words", keyword)
        ),
    )
    matched_rules = F.filter(
        candidate_rules, lambda rule: regexp_like("words", rule.pattern)
    )
    return sort_array(flatten(transform(matched_rules, _find_rule_matches)))


def _find_rule_matches(rule: Column, number: Column) -> Column:
    """Find the word offsets of a rule's matches by wrapping them in angle brackets, which never occur in words."""

    def extract_matches(words: Column) -> Column:
        def find_positions(marker: str) -> Column:
            return array_compact(
                transform(words, lambda word, index: when(word.contains(marker), index))
            )

        return zip_with(find_positions("<"), find_positions(">"), build_match)

    def build_match(first: Column, last: Column) -> Column:
        fields = {
            "start": first,
            "shortness": first - last,
            "rule": number,
            "end": last + 1,
        }
        fields |= {name: rule[name] for name in ("label", "priority", "confidence")}
        return struct(*[value.alias(name) for name, value in fields.items()])

    marked_text = trim(regexp_replace("words", rule.pattern, lit(" <$1>")))
    return flatten(transform(array(split(marked_text, " ")), extract_matches))


def _max_overlap_distance() -> Column:
    """Bound the index distance between overlapping matches, given that each rule has at most one match per word."""
    max_length = array_max(transform("matches", lambda match: match.end - match.start))
    return max_length * size(array_distinct("matches.rule"))


def _drop_suppressed_matches() -> Column:
    def should_keep(match: Column, index: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            overlaps = (other.start < match.end) & (match.start < other.end)
            contains = (other < match) & (other.end >= match.end)
            return overlaps & (
                (other.priority > match.priority)
                | (other.priority == match.priority) & contains
            )

        nearby_matches = F.slice(
            "matches", greatest(index + 1 - col("reach"), lit(1)), 2 * col("reach") + 1
        )
        return match.label.isNotNull() & ~exists(nearby_matches, is_suppressed_by)

    return F.filter("matches", should_keep)


def _to_detections(matches_column: str) -> Column:
    field_names = ("start", "end", "label", "confidence")
    return transform(
        matches_column,
        lambda match: struct(*[match[name].alias(name) for name in field_names]),
    )
