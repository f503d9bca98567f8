"""Discover the available monthly files from stored copies of the publisher's listing pages."""

from collections.abc import Sequence
from functools import reduce
from http import HTTPStatus
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
)

from cordon.functions.markup import extract_href_attributes, href_value
from cordon.functions.urls import resolve_url
from cordon.operators.rows import create_literal_df, with_column_once
from cordon.schemas import monthly_file_pattern
from cordon.settings import SERVICES, AuditSettings

_EXPECTED_FILE_SCHEMA = {
    "filename": "string",
    "service": "string",
    "year": "int",
    "month": "int",
}


def _filter_successful_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(col("http_status") == HTTPStatus.OK.value)


def _is_trip_file(
    href: Column, suffix: str = ".parquet", keywords: Sequence[str] = SERVICES
) -> Column:
    """Match against the raw href, so a case mismatch, a query string or trailing whitespace fails the check."""
    return href.endswith(suffix) & reduce(or_, map(href.contains, keywords))


def extract_file_links(
    pages: DataFrame, suffix: str = ".parquet", keywords: Sequence[str] = SERVICES
) -> DataFrame:
    """Extract an absolute ``link`` for each href that ends in ``suffix`` and contains a keyword, skipping failed pages.

    ``pos`` is the zero-based index among all hrefs on the page, including rejected ones. Links are not deduplicated.
    """
    attributes = posexplode(extract_href_attributes(col("html"))).alias(
        "pos", "attribute"
    )
    anchors = _filter_successful_pages(pages).select("page_id", "url", attributes)
    href = col("href")
    link = when(href.startswith("http"), href).otherwise(resolve_url(col("url"), href))
    return (
        with_column_once(anchors, "href", href_value(col("attribute")))
        .filter(_is_trip_file(href, suffix, keywords))
        .select("page_id", "pos", link.alias("link"))
    )


def extract_listed_files(pages: DataFrame) -> DataFrame:
    """Return ``filename`` and ``fetched_at`` for each linked trip file, deduplicated within each page."""
    hrefs = transform(extract_href_attributes(col("html")), href_value)
    file_hrefs = F.filter(hrefs, lambda href: _is_trip_file(href))
    filenames = transform(file_hrefs, lambda href: substring_index(href, "/", -1))
    return _filter_successful_pages(pages).select(
        explode(array_distinct(filenames)).alias("filename"), "fetched_at"
    )


def expected_files(
    spark: SparkSession, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """List the files required for each service: every month of the audit year, plus the donor months."""
    return create_literal_df(
        spark,
        [(name, *file) for name, file in settings.expected_files.items()],
        _EXPECTED_FILE_SCHEMA,
    )


def resolve_source_files(
    expected: DataFrame, links: DataFrame, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Add the first ``link``, by page and position, that contains each expected filename, or null if none matches.

    Monthly filenames are extracted from the links, which turns the substring search into an equi-join.
    """
    filenames = regexp_extract_all("link", lit(monthly_file_pattern(services)), 0)
    first_links = (
        links.withColumn("filename", explode(filenames))
        .groupBy("filename")
        .agg(min_by("link", struct("page_id", "pos")).alias("link"))
    )
    return expected.join(first_links, "filename", "left")


def missing_source_files(
    resolved_files: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Return expected files that have no link, with ``status`` ``impute``, ``unreleased`` or ``history_missing``."""
    return (
        resolved_files.filter(col("link").isNull())
        .drop("link")
        .withColumn("status", _missing_status(settings))
    )


def source_status(
    resolved_files: DataFrame,
    landed_files: DataFrame,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Add a ``status``: ``present`` or ``download`` for files with a link, otherwise the missing-file status."""
    status = (
        when(col("link").isNull(), _missing_status(settings))
        .when(col("_landed"), "present")
        .otherwise("download")
    )
    landed_flags = landed_files.select("filename", lit(True).alias("_landed"))
    return resolved_files.join(landed_flags, "filename", "left").select(
        *resolved_files.columns, status.alias("status")
    )


def _missing_status(settings: AuditSettings) -> Column:
    return (
        when(col("year") != settings.year, "history_missing")
        .when(col("month") == settings.imputed_month, "impute")
        .otherwise("unreleased")
    )
