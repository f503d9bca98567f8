"""Tests for validating and flattening weather responses."""

import json
import random
from datetime import date

from cordon import schemas
from cordon.operators import weather
from tests.building import NOON, make_df, payload, make_response
from tests.comparing import collect_sorted_rows

DAY, NEXT_DAY = date(2025, 1, 1), date(2025, 1, 2)
VALID_PAYLOAD = payload([DAY], [1.5])

# Synthetic payloads, most of them deliberately corrupted.
PAYLOADS_BY_VERDICT = {
    "usable": [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\t ",
        payload([], []),
        payload([DAY, DAY], [None, None]),
        payload(["2024-02-29"] * 4, [0, -1, 1e-30, 10**30]),
        '{"seal": [{}], "daily": {"precipitation_sum": [1], "unit": "mm", "time": ["2025\\u002d01-01"]}}',
    ],
    "bad_json": [
        None,
        "",
        "null",
        "7",
        "<html>",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "}",
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + " x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("1.5", "NaN"),
        VALID_PAYLOAD.replace("1.5", "01"),
        VALID_PAYLOAD.replace("1.5", "1.5,"),
    ],
    "missing_series": [
        "{}",
        '{"daily": 5}',
        '{"daily": [{"time": [], "precipitation_sum": []}]}',
        '{"daily": {"time": []}}',
        '{"daily": {"time": null, "precipitation_sum": []}}',
        '{"daily": {"time": "[]", "precipitation_sum": []}}',
        '{"daily": {"time": [], "precipitation_sum": {}}}',
        VALID_PAYLOAD.replace("daily", "Daily"),
    ],
    "uneven_series": [payload([DAY, NEXT_DAY], [1]), payload([], ["n/a"])],
    "bad_value": [
        *(
            payload([DAY, day], [1, 2])
            for day in [
                "2025-02-30",
                "2025-1-2",
                "2025-01-02T00:00",
                " 2025-01-02",
                "2025",
            ]
        ),
        *(
            payload([DAY, day], [1, 2])
            for day in [
                "0000-01-01",
                "2025-01-02,2025-01-03",
                "",
                None,
                20250102,
                [DAY],
            ]
        ),
        *(
            payload([DAY, DAY], [reading, 2])
            for reading in ["n/a", "1.5", "NaN", "", True, [1], {"mm": 1}]
        ),
    ],
}


def make_responses_df(spark, rows):
    return make_df(spark, rows, schemas.WEATHER_RESPONSE_SCHEMA)


def test_verdict_reports_first_failed_check(spark):
    cases = [
        (text, 200, verdict)
        for verdict, payloads in PAYLOADS_BY_VERDICT.items()
        for text in payloads
    ]
    cases += [(VALID_PAYLOAD, 503, "http_error"), (None, None, "http_error")]
    responses_df = make_responses_df(
        spark,
        [
            make_response(i, text, http_status=status)
            for i, (text, status, _) in enumerate(cases)
        ],
    )
    validated_df = (
        weather.with_verdict(responses_df)
        .orderBy("response_id")
        .select("payload", "http_status", "verdict")
    )
    assert list(map(tuple, validated_df.collect())) == cases
    flattened_ids = {
        row.response_id for row in weather.flatten_daily_weather(responses_df).collect()
    }
    assert flattened_ids == {
        i
        for i, (text, _, verdict) in enumerate(cases)
        if verdict == "usable" and "[]" not in text
    }


def test_duplicate_json_key_does_not_change_verdict(spark):
    cases = [
        (text, verdict)
        for verdict, payloads in PAYLOADS_BY_VERDICT.items()
        for text in payloads
        if text and text[:2] == '{"'
    ]
    responses_df = make_responses_df(
        spark,
        [
            make_response(i, '{"a": 1, "a": 2, ' + text[1:])
            for i, (text, _) in enumerate(cases)
        ],
    )
    validated_rows = weather.with_verdict(responses_df).orderBy("response_id").collect()
    assert [row.verdict for row in validated_rows] == [verdict for _, verdict in cases]
    assert {verdict for _, verdict in cases} == set(PAYLOADS_BY_VERDICT)


def is_usable(text: str) -> bool:
    try:
        # ``int`` rejects NaN and Infinity, which are not valid JSON.
        daily = json.loads(text, parse_constant=int)["daily"]
        entries = list(zip(daily["time"], daily["precipitation_sum"], strict=True))
        has_valid_dates = all(
            date.fromisoformat(day).isoformat() == day for day, _ in entries
        )
        return has_valid_dates and all(
            reading is None or type(reading) in (int, float) for _, reading in entries
        )
    except (KeyError, TypeError, ValueError):
        return False


def test_validation_matches_stdlib_parser_on_fuzzed_payloads(spark):
    # A synthetic payload, corrupted at random for this test.
    base_payload = f'{{"units": {{"time": [1, null]}}, {payload([DAY, NEXT_DAY], [1.5, None])[1:-1]}, "site": "é"}}'
    choice = random.Random(0).choice
    fuzzed_payloads = set()
    for _ in range(5000):
        offset = choice(range(len(base_payload) + 1))
        fuzzed_payloads.add(
            base_payload[:offset]
            + choice(["", "", "null", "NaN", "[]", *'{}[],:"\\ -.e019'])
            + base_payload[offset + choice([0, 1, 4]) :]
        )
    validated_df = weather.with_verdict(
        make_responses_df(spark, [make_response(1, text) for text in fuzzed_payloads])
    )
    assert {
        row.payload for row in validated_df.filter("verdict = 'usable'").collect()
    } == set(filter(is_usable, fuzzed_payloads))


def test_preserves_null_readings_and_duplicate_dates(spark):
    responses_df = make_responses_df(
        spark, [make_response(1, payload([DAY, DAY, NEXT_DAY], [1.5, 2, None]))]
    )
    flattened_df = weather.flatten_daily_weather(responses_df).select(
        "pos", "date", "precipitation"
    )
    assert collect_sorted_rows(flattened_df) == [
        (0, DAY, 1.5),
        (1, DAY, 2.0),
        (2, NEXT_DAY, None),
    ]
    assert collect_sorted_rows(
        weather.with_verdict(responses_df).select("day_count", "null_readings")
    ) == [(3, 1)]


def test_selects_latest_usable_response_by_fetch_time_then_id(spark):
    rows = [
        make_response(9, VALID_PAYLOAD, fetched_at=NOON),
        make_response(1, VALID_PAYLOAD, fetched_at=NOON.replace(hour=13)),
        make_response(2, payload([], []), fetched_at=NOON.replace(hour=13)),
        make_response(3, VALID_PAYLOAD[:-1]),
        make_response(4, VALID_PAYLOAD, site="Central"),
        make_response(5, VALID_PAYLOAD, request_year=2024),
    ]
    assert collect_sorted_rows(
        weather.get_latest_site_response(make_responses_df(spark, rows)).select(
            "response_id"
        )
    ) == [(2,)]
