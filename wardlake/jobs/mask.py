"""Masking job: bind masks to columns so that only authorized principals see identifiers.

Data is stored unmasked. Applications read it through `read_as_principal`, and SQL clients through a
view that checks `current_user()`. For the published admissions, the view has the table's own name.
Both check group membership on every read. Neither prevents direct access to the table's files or
the restricted database, so protect those with storage and catalog permissions.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from wardlake import tables
from wardlake.operators.masks import MASKS, resolve_mask
from wardlake.plans import access
from wardlake.schemas import COLUMN_MASKS_SCHEMA, GROUP_MEMBERS_SCHEMA
from wardlake.sources.catalog import define_view, quote_name, quote_sql_string
from wardlake.sources.frames import create_local_dataframe
from wardlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_BINDING_KEY = ["table_schema", "table_name", "column_name"]


def mask(warehouse: Warehouse) -> dict[str, str]:
    """Mask the identifier columns of the admissions table and return all of its mask bindings."""
    return bind_masks(warehouse, tables.ADMISSIONS, access.IDENTIFIER_MASKS)


def bind_masks(
    warehouse: Warehouse, table: Table, masks: Mapping[str, str]
) -> dict[str, str]:
    """Upsert `masks` into the policy, create the table's masked view, and return its bindings."""
    if not warehouse.exists(tables.GROUP_MEMBERS):
        empty_members_df = create_local_dataframe(
            warehouse.spark, [], GROUP_MEMBERS_SCHEMA
        )
        warehouse.replace(tables.GROUP_MEMBERS, empty_members_df)

    bindings = (
        get_mask_bindings(warehouse, table)
        if warehouse.exists(tables.COLUMN_MASKS)
        else {}
    )
    if not masks.items() <= bindings.items():
        rows = [(table.layer, table.name, *binding) for binding in masks.items()]
        new_bindings_df = create_local_dataframe(
            warehouse.spark, rows, COLUMN_MASKS_SCHEMA
        )
        warehouse.upsert(tables.COLUMN_MASKS, new_bindings_df, _BINDING_KEY)
        bindings = get_mask_bindings(warehouse, table)

    warehouse.register(tables.GROUP_MEMBERS)
    _create_mask_functions(warehouse)
    _create_masked_view(warehouse, table, bindings)
    log.info("masks on %s: %s", warehouse.name(table), bindings)
    return bindings


def get_mask_bindings(warehouse: Warehouse, table: Table) -> dict[str, str]:
    """Return the table's column-to-mask mapping from the stored policy."""
    return access.load_bindings(
        warehouse.read(tables.COLUMN_MASKS), table.layer, table.name
    )


def read_as_principal(warehouse: Warehouse, table: Table, principal: str) -> DataFrame:
    """Read the table with the masks that apply to `principal`. Fails if no policy is stored."""
    df = warehouse.read(table)
    bindings = get_mask_bindings(warehouse, table)
    if missing := sorted(bindings.keys() - set(df.columns)):
        log.warning(
            "masks are bound to columns that %s lacks: %s",
            warehouse.name(table),
            missing,
        )
    return access.mask_for_reader(
        df, warehouse.read(tables.GROUP_MEMBERS), principal, bindings
    )


def get_masked_view_name(warehouse: Warehouse, table: Table) -> str:
    """Return the name of the masked view that SQL clients use to read the table."""
    return f"{warehouse.namespace}_{table}" + ("" if table.restricted else "_masked")


def _build_authorization_sql(warehouse: Warehouse) -> str:
    return (
        f"EXISTS (SELECT 1 FROM {warehouse.name(tables.GROUP_MEMBERS)} "
        f"WHERE principal = current_user() AND group_name = {quote_sql_string(access.AUTHORIZED_GROUP)})"
    )


def _create_mask_functions(warehouse: Warehouse) -> None:
    """Register each mask as a single-argument SQL function for analysts' queries and views."""
    database = warehouse.create_layer(tables.COLUMN_MASKS.layer)
    for name, definition in MASKS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE FUNCTION {database}.{name}(value {definition.sql_type}) "
            f"RETURNS {definition.sql_type} "
            f"RETURN if({_build_authorization_sql(warehouse)}, value, {definition.replacement})"
        )


def _create_masked_view(
    warehouse: Warehouse, table: Table, bindings: Mapping[str, str]
) -> None:
    """Create the view with masks inlined, so authorization is checked once, not per column."""

    def build_select_expr(field: StructField) -> str:
        column = quote_name(field.name)
        if field.name not in bindings:
            return column
        definition = resolve_mask(field, bindings[field.name])
        masked_value = definition.replacement if definition else "NULL"
        return f"if(_authorized, {column}, {masked_value}) AS {column}"

    warehouse.register(table)
    warehouse.create_layer(table.layer)
    schema = warehouse.read(table).schema
    query = (
        f"SELECT {', '.join(map(build_select_expr, schema))} "
        f"FROM (SELECT *, {_build_authorization_sql(warehouse)} AS _authorized FROM {warehouse.name(table)})"
    )
    define_view(warehouse.spark, get_masked_view_name(warehouse, table), schema, query)
