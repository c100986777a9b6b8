"""DuckDB SQL reference implementations of the corpus queries, used to cross-check Spark results."""

from importlib import resources


def _read_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


BENCHMARK_OVERLAP_SQL = _read_sql("benchmark_overlap")
ARCHIVED_PAGES_SQL = _read_sql("archived_pages")
