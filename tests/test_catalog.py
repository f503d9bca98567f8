"""Tests for the query catalog used by the CLI."""

import inspect

from cordon.queries import sql
from cordon.queries.catalog import QUERIES


def test_queries_have_docstrings_and_require_only_spark_and_data_dir():
    for name, query in QUERIES.items():
        parameters = inspect.signature(query).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        assert required == ["spark", "data_dir"], name
        assert query.__doc__, name


def test_every_sql_query_is_registered_in_catalog():
    assert set(sql.list_query_names()) <= set(QUERIES)
