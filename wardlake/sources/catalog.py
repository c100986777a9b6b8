"""Register tables in the Spark catalog so SQL clients can query them by name.

All tables are external, so these statements never modify their data files.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(location)}"
    )


def define_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    file_format: str,
    location: str,
    partition_columns: Sequence[str],
) -> bool:
    """Register an external table at `location` and return whether a new entry was created.

    The table comment stores a hash of the definition. If the hash is unchanged, the table is only
    refreshed, so it stays available to readers after a routine write.
    """
    columns = [
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in schema
    ]
    definition = f"({', '.join(columns)}) USING {file_format} LOCATION {quote_sql_string(location)}"
    if partition_columns:
        partition_ddl = ", ".join(f"{column} string" for column in partition_columns)
        definition += f" PARTITIONED BY ({partition_ddl})"
    if (comment := _drop_if_definition_changed(spark, name, definition)) is None:
        return False
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} {definition} COMMENT {comment}")
    return True


def define_view(spark: SparkSession, name: str, schema: StructType, query: str) -> None:
    """Create or replace the view `name`, unless `query` and its output `schema` are unchanged."""
    if comment := _drop_if_definition_changed(
        spark, name, f"{schema.simpleString()} {query}"
    ):
        spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT {comment} AS {query}")


def _drop_if_definition_changed(
    spark: SparkSession, name: str, definition: str
) -> str | None:
    """Drop an outdated external table; return the new entry's comment, or None if unchanged."""
    comment = f"wardlake definition {sha256(definition.encode()).hexdigest()}"
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if existing_table.description == comment:
            spark.catalog.refreshTable(name)
            return None
        if existing_table.tableType == "MANAGED":
            raise ValueError(
                f"{name} belongs to the catalog; dropping it would delete its data"
            )
        if existing_table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {name}")
    return quote_sql_string(comment)


def add_partitions(spark: SparkSession, name: str, partitions: Sequence[str]) -> None:
    """Register partitions from paths such as `a=1/b=2`, skipping any that already exist."""

    def build_partition_spec(path: str) -> str:
        pairs = (segment.split("=", 1) for segment in path.split("/"))
        return f"PARTITION ({', '.join(f'{key} = {quote_sql_string(value)}' for key, value in pairs)})"

    if partitions:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(build_partition_spec, partitions))}"
        )
