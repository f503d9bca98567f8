"""Tests for link extraction against the standard library's HTML parser, RFC 3986 and synthetic pages."""

from collections import Counter, defaultdict
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, transform

from cordon import schemas
from cordon.functions.markup import extract_href_attributes, href_value
from cordon.functions.urls import resolve_url
from cordon.operators import listings
from cordon.queries import inputs, live, runs
from tests.building import make_df, make_page
from tests.comparing import assert_same_rows, collect_sorted_rows, select

# Synthetic HTML, much of it deliberately malformed, mapped to the hrefs a browser would parse from it.
MARKUP_CASES = {
    """<a href="a"><A HREF='b'><a href=c><a\n x=1 href = "d" >""": ["a", "b", "c", "d"],
    """<a href=""><a href><a href=><a name="n"><a>""": ["", "", ""],
    """<a href=" a b "><a href=x/><a/href='y'/><a x="1"href="z">""": [
        " a b ",
        "x/",
        "y",
        "z",
    ],
    """<a title="1 > 0" href="a"><a title='href="no"' data-href=no hreflang=no href=b href=no>""": [
        "a",
        "b",
    ],
    """<a href="it's"><a href='say "a"'><a href=a"b><a href==a>""": [
        "it's",
        'say "a"',
        'a"b',
        "=a",
    ],
    """<area href=no><abbr href=no><link href=no></a href=no><img alt="<a href=no>"><a href=a>""": [
        "a"
    ],
    """<!-- <a href=no> --><a href=a><!--><a href=b><!-- x --!><a href=c><!-- <a href=no>""": [
        "a",
        "b",
        "c",
    ],
    """<script>"<!-- <a href=no>"</SCRIPT ><a href=a><style><a href=no></style><scripted><a href=b>""": [
        "a",
        "b",
    ],
    """<!-- <script> --><a href=a><textarea><a href=no></textarea><script><a href=no>""": [
        "a"
    ],
    """1 < 2 <a href=a> <<a href=b> <?x <a href=no> <b<a href=no> <a href="never closed>""": [
        "a",
        "b",
    ],
    """<a href="r&amp;d &amp;amp; &eacute;&sol;&#46;&#x2E;&#0000065&#x1F600;">""": [
        "r&d &amp; é/..A😀"
    ],
    """<a href="?a&copy=1&copy &unknown; & &#; &#0;&#xD800;&#99999999999999999999;">""": [
        "?a&copy=1© &unknown; & &#; ���"
    ],
    """<a href="&#150;&#x80;&#129;&#159;&#160;">""": ["\u2013\u20ac\x81\u0178\xa0"],
    "<p " + 'x="y" ' * 50_000 + "><!--" + "-" * 300_000 + "><a href=last>": ["last"],
    "<a" * 150_000 + "><a href=last>": ["last"],
    "": [],
}

# Reference resolution examples from RFC 3986, section 5.4, for the base URI http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
}


class AnchorParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.hrefs = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value or "" for name, value in attrs if name == "href"][:1]


@pytest.fixture
def parsed_links(any_dir) -> list[tuple]:
    """Return sorted (page_id, position, link, fetched_at) tuples for all trip file links."""
    pages = select(
        any_dir,
        "SELECT page_id, url, html, fetched_at FROM listing_pages WHERE http_status = 200",
    )
    return sorted(
        (
            page_id,
            pos,
            href if href.startswith("http") else urljoin(url, href),
            fetched_at,
        )
        for page_id, url, html, fetched_at in pages
        for pos, href in enumerate(AnchorParser(html or "").hrefs)
        if href.endswith(".parquet")
        and any(service in href for service in ("yellow", "green"))
    )


def test_extracted_links_match_stdlib_parser(spark, any_dir, parsed_links):
    assert_same_rows(
        collect_sorted_rows(inputs.extract_file_links(spark, any_dir)),
        [link[:3] for link in parsed_links],
    )


def test_each_expected_file_gets_its_first_link_and_status(
    spark, any_dir, parsed_links
):
    landed_files = {
        name for (name,) in select(any_dir, "SELECT DISTINCT source_file FROM trips")
    }
    expected = []
    for service in ("yellow", "green"):
        for year, month in [
            (2023, 12),
            (2024, 12),
            *((2025, month) for month in range(1, 13)),
        ]:
            name = schemas.monthly_file_name(service, year, month)
            links = [link for _, _, link, _ in parsed_links if name in link]
            missing_status = (
                "history_missing"
                if year < 2025
                else "impute" if month == 12 else "unreleased"
            )
            outcome = (
                (links[0], "present" if name in landed_files else "download")
                if links
                else (None, missing_status)
            )
            expected.append((name, service, year, month, *outcome))
    assert_same_rows(
        collect_sorted_rows(runs.source_ingestion_run(spark, any_dir)), expected
    )
    assert_same_rows(
        collect_sorted_rows(inputs.resolve_source_files(spark, any_dir)),
        [row[:5] for row in expected],
    )
    expected_missing = [
        (*file, status) for *file, link, status in expected if link is None
    ]
    assert_same_rows(
        collect_sorted_rows(inputs.missing_source_files(spark, any_dir)),
        expected_missing,
    )


def test_file_catalog_counts_distinct_pages(spark, any_dir, parsed_links):
    fetches_by_file = defaultdict(dict)
    for page_id, _, link, fetched_at in parsed_links:
        fetches_by_file[link.rpartition("/")[2]][page_id] = fetched_at
    expected = [
        (name, min(times.values()), max(times.values()), len(times))
        for name, times in fetches_by_file.items()
    ]
    assert_same_rows(
        collect_sorted_rows(live.stream_file_discovery(spark, any_dir)), expected
    )


def test_href_parsing_matches_browser_behavior(spark):
    html_df = make_df(spark, [(html,) for html in MARKUP_CASES], {"html": "string"})
    hrefs_df = html_df.select(
        transform(extract_href_attributes(col("html")), href_value)
    )
    assert [hrefs for (hrefs,) in hrefs_df.collect()] == list(MARKUP_CASES.values())


def test_resolve_url_follows_rfc_3986(spark):
    cases = [
        ("http://a/b/c/d;p?q", link, target) for link, target in RFC_EXAMPLES.items()
    ] + [
        ("https://a", "é f", "https://a/é f"),
        ("https://a?from=/x/y#top/", "g", "https://a/g"),
        ("https://a/b/", "//c/d/../e//f", "https://c/e//f"),
        ("https://a/b/../c/", "g//../h", "https://a/c/g/h"),
    ]
    links_df = make_df(
        spark, [case[:2] for case in cases], {"base": "string", "link": "string"}
    )
    assert_same_rows(
        collect_sorted_rows(
            links_df.select("*", resolve_url(col("base"), col("link")))
        ),
        cases,
    )


def test_link_positions_count_filtered_hrefs_and_failed_pages_are_skipped(spark):
    hrefs = [
        "yellow.parquet?x=1",
        "Yellow.parquet",
        "shuttle.parquet",
        "green.parquet ",
        "/t/green.parquet",
    ]
    html = "".join(
        f'<a href="{href}">'
        for href in [*hrefs, "http://x/../yellow.parquet", "/t/green.parquet"]
    )
    pages = [
        make_page(1, html),
        make_page(2, html, http_status=404),
        make_page(3, html, http_status=None),
        make_page(4, None),
    ]
    assert collect_sorted_rows(
        listings.extract_file_links(make_df(spark, pages, schemas.LISTING_PAGE_SCHEMA))
    ) == [
        (1, 4, "https://example.com/t/green.parquet"),
        (1, 5, "http://x/../yellow.parquet"),
        (1, 6, "https://example.com/t/green.parquet"),
    ]


def test_all_files_are_reported_missing_without_listing_pages(spark, empty_dir):
    status_counts = Counter(
        row.status for row in inputs.missing_source_files(spark, empty_dir).collect()
    )
    assert status_counts == {"impute": 2, "unreleased": 22, "history_missing": 4}
