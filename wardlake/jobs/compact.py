"""The compaction job: apply the revisions written by merges and streams to their base tables.

Compaction never changes results, but reads slow down as revisions accumulate. Run it between loads.
"""

from wardlake import tables
from wardlake.sources.warehouse import Table, Warehouse


def compact(warehouse: Warehouse) -> list[str]:
    """Compact all tables that have revisions and return their names."""
    all_tables = [table for table in vars(tables).values() if isinstance(table, Table)]
    return [str(table) for table in all_tables if warehouse.compact(table)]
