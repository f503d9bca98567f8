"""Parse stored weather responses into daily precipitation readings."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    desc,
    from_json,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from cordon.operators.rows import with_column_once
from cordon.settings import AUDIT_YEAR, WEATHER_SITE

USABLE = "usable"
_SERIES_SCHEMA = "daily: struct<time: array<string>, precipitation_sum: array<double>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATES_PATTERN = r"\A(?:(?!0000)\d\d\d\d-\d\d-\d\d(?:,|\z))*+\z"
_CHECKSUM_FIELD = "payload_hash"


def _is_http_ok() -> Column:
    return col("http_status").eqNullSafe(HTTPStatus.OK.value)


def _checksum_json() -> Column:
    return concat(
        lit(f'{{"{_CHECKSUM_FIELD}":'), xxhash64("payload").cast("string"), lit("}")
    )


def _payload_with_checksum() -> Column:
    """Wrap the payload in a JSON array, followed by an object containing its checksum.

    Spark's JSON parsers ignore trailing content after the first value. The checksum is parsed as the second element
    only if the payload is exactly one complete JSON value.
    """
    return concat(lit("["), "payload", lit(","), _checksum_json(), lit("]"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``series``, a struct of the parallel arrays ``dates`` and ``readings``, or null if the response is invalid.

    A valid response has status 200 and is a single JSON object with equal-length arrays of valid dates and nullable
    numbers. One bad entry invalidates the whole response. Malformed payloads never fail the job.
    """
    wrapped_payload = when(_is_http_ok(), _payload_with_checksum())
    json_values = from_json(
        wrapped_payload,
        f"array<struct<{_SERIES_SCHEMA}, {_CHECKSUM_FIELD}: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    daily = get("_values", 0)["daily"]
    checksum = get("_values", 1)[_CHECKSUM_FIELD]
    date_strings = daily["time"]
    readings = daily["precipitation_sum"]
    parsed_responses = with_column_once(
        with_column_once(responses, "_values", json_values),
        "_dates",
        date_strings.try_cast("array<date>"),
    )
    is_valid = (
        (checksum == xxhash64("payload"))
        & (array_size(date_strings) == array_size(readings))
        & (array_size(date_strings) == array_size(array_compact("_dates")))
        & array_join(date_strings, ",").rlike(_ISO_DATES_PATTERN)
    )
    series = when(
        is_valid, struct(col("_dates").alias("dates"), readings.alias("readings"))
    )
    return with_column_once(parsed_responses, "series", series).drop(
        "_values", "_dates"
    )


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add the validation result as ``verdict``, plus ``day_count`` and ``null_readings`` if it is ``usable``.

    Any other result names the first failed check: ``http_error``, ``bad_json``, ``missing_series``, ``uneven_series``
    or ``bad_value``. Only invalid payloads are reparsed, with all entries read as strings, to classify the failure.
    """
    is_valid = col("series").isNotNull()
    readings = col("series.readings")
    is_object = col("payload").rlike(r"\A\s*\{")
    is_well_formed = (
        get(
            from_json(_payload_with_checksum(), "array<string>", _STRICT_JSON_OPTIONS),
            1,
        )
        == _checksum_json()
    )
    day_count, reading_count = (
        array_size(
            from_json(
                "payload", f"daily struct<{name}: array<string>>", _STRICT_JSON_OPTIONS
            )["daily"][name]
        )
        for name in ("time", "precipitation_sum")
    )
    validation_result = (
        when(is_valid, USABLE)
        .when(~_is_http_ok(), "http_error")
        .when(~(is_object & is_well_formed).eqNullSafe(True), "bad_json")
        .when(day_count.isNull() | reading_count.isNull(), "missing_series")
        .when(day_count != reading_count, "uneven_series")
        .otherwise("bad_value")
    )
    return parse_responses(responses).select(
        *responses.columns,
        validation_result.alias("verdict"),
        array_size(readings).alias("day_count"),
        (array_size(readings) - array_size(array_compact(readings))).alias(
            "null_readings"
        ),
    )


def explode_readings(parsed_responses: DataFrame) -> DataFrame:
    """Explode each series into rows of ``pos``, ``date`` and ``precipitation``, keeping the response metadata."""
    return (
        parsed_responses.select("*", posexplode("series.dates").alias("pos", "date"))
        .withColumn("precipitation", get("series.readings", "pos"))
        .drop("payload", "series")
    )


def flatten_daily_weather(responses: DataFrame) -> DataFrame:
    """Flatten all valid responses to one row per reading, keeping null readings and duplicate dates."""
    return explode_readings(parse_responses(responses.filter(_is_http_ok())))


def get_latest_responses(responses: DataFrame, *years: int) -> DataFrame:
    """Return the latest valid response, parsed, for each site and requested year.

    Spark applies the rank limit within each task first, so only one response per site, year and task is shuffled.
    """
    candidates = responses.filter(col("request_year").isin(*years) & _is_http_ok())
    valid_responses = (
        parse_responses(candidates).filter(col("series").isNotNull()).drop("payload")
    )
    recency_window = Window.partitionBy("site", "request_year").orderBy(
        desc("fetched_at"), desc("response_id")
    )
    return (
        valid_responses.withColumn("_rank", row_number().over(recency_window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )


def get_latest_site_response(
    responses: DataFrame, site: str = WEATHER_SITE, year: int = AUDIT_YEAR
) -> DataFrame:
    """Return the latest valid response, parsed, for one site and year, or an empty DataFrame if there is none."""
    return get_latest_responses(responses.filter(col("site") == site), year)


def daily_rain(parsed_responses: DataFrame) -> DataFrame:
    """Return the ``date`` and ``precipitation`` of every reading."""
    return explode_readings(parsed_responses).select("date", "precipitation")


def max_daily_rain(parsed_responses: DataFrame) -> DataFrame:
    """Return the maximum ``precipitation`` per site and date, since dates may be duplicated."""
    return (
        explode_readings(parsed_responses)
        .groupBy("site", "date")
        .agg(F.max("precipitation").alias("precipitation"))
    )
