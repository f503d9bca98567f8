"""Reference DuckDB SQL that the tests use to validate each query's results. Not optimized for scale."""

from importlib.resources import files


def with_common_tables(query: str) -> str:
    """Wrap ``query`` in a statement that includes the CTEs from ``common_tables.sql``."""
    return f"{_read('common_tables')}SELECT * FROM (\n{query}\n)"


def load_query_sql(name: str) -> str:
    """Load a query's reference SQL, which expects views named after the archive tables."""
    return with_common_tables(_read(name))


def list_query_names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    return sorted(names - {"common_tables"})


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
