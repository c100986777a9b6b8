"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark code.

Each statement reads the snapshot's tables through views of the same names. `${name}` includes the
file `name.sql`. A common table expression that shadows a table name overrides that input for an
included statement.
"""

from importlib import resources
from importlib.resources.abc import Traversable
from string import Template

# Queries that reuse another query's SQL because they compute the same result in a different way.
_QUERY_ALIASES = {
    "route_valid": "silver_curate",
    "route_quarantine": "silver_quarantine",
    "publish_admissions": "gold_publish",
    "metrics_long": "gold_metrics",
    "stream_gold_publish": "gold_metrics",
    "table_overwrite": "cleanse_typed",
}


def has_expected_sql(name: str) -> bool:
    """Return whether query `name` has reference SQL that produces its exact result."""
    return _get_sql_file(name).is_file()


def expected_sql(name: str) -> str:
    """Return the reference SQL for `name`, with includes expanded recursively."""
    template = Template(_get_sql_file(name).read_text(encoding="utf-8"))
    includes = {
        identifier: expected_sql(identifier)
        for identifier in template.get_identifiers()
    }
    return template.safe_substitute(includes)


def _get_sql_file(name: str) -> Traversable:
    return (
        resources.files(__package__) / "sql" / f"{_QUERY_ALIASES.get(name, name)}.sql"
    )
