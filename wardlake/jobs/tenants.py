"""Per-tenant jobs: rebuild tenants that have new files, and offboard a tenant."""

import logging
from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake import tables
from wardlake.jobs import curate, ingest, publish, refresh
from wardlake.sources import scratch
from wardlake.sources.frames import collect_bounded
from wardlake.sources.landing import MAX_FEEDS, Feed, LandingArea, load_feeds
from wardlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch.scope()
def refresh_changed(
    warehouse: Warehouse, landing: LandingArea, clock: datetime
) -> list[str]:
    """Rebuild tenants whose files or feeds changed since the last refresh and return their IDs.

    Requires a previously refreshed warehouse partitioned by tenant. Other tenants' files are not
    modified. The file listing is captured first and saved last, so a file arriving mid-run or an
    interrupted run only triggers another rebuild.
    """
    # The saved listing is only consistent with all tables once its refresh has completed.
    refresh.resume(warehouse, landing)
    previous_files_df = warehouse.read(tables.REFRESHED_FILES)
    feeds = load_feeds(warehouse.read(tables.TENANT_CONFIG))
    current_files_df = ingest.snapshot_file_listing(landing, feeds)

    diff_df = current_files_df.exceptAll(previous_files_df).union(
        previous_files_df.exceptAll(current_files_df)
    )
    changed_df = diff_df.select(F.trim("tenant_id")).distinct()
    tenant_ids = {
        tenant
        for (tenant,) in collect_bounded(changed_df, MAX_FEEDS, "changed tenants")
    }
    if tenant_ids:
        tenant_feeds = [
            feed for feed in feeds if feed.tenant_id.strip(" ") in tenant_ids
        ]
        # Tenant IDs are stored verbatim from the feeds in the raw table, and trimmed elsewhere.
        tenant_files_df = current_files_df.union(previous_files_df).where(
            F.trim("tenant_id").isin(list(tenant_ids))
        )
        id_variants = F.explode(F.array("tenant_id", F.trim("tenant_id"))).alias(
            "tenant_id"
        )
        scope = warehouse.scope_of_tenants(tenant_files_df.select(id_variants))
        _rebuild_tenant_partitions(warehouse, landing, tenant_feeds, scope, clock)
        warehouse.replace(tables.REFRESHED_FILES, current_files_df)
    log.info("rebuilt tenants of %s: %s", warehouse.namespace, sorted(tenant_ids))
    return sorted(tenant_ids)


def _rebuild_tenant_partitions(
    warehouse: Warehouse,
    landing: LandingArea,
    feeds: list[Feed],
    scope: list[str],
    clock: datetime,
) -> None:
    with landing.packed_reads():
        warehouse.replace(
            tables.RAW, ingest.with_load_time(landing.read(feeds), clock), scope
        )
    validated_df = curate.validate_and_materialize(
        warehouse.read(tables.RAW, scope), clock
    )
    curate.write_silver(warehouse, validated_df, scope)
    publish.write_gold(warehouse, scope)


def offboard(
    warehouse: Warehouse,
    landing: LandingArea,
    clock: datetime,
    tenant_id: str,
    *,
    skip: Collection[str] = (),
) -> DataFrame:
    """Deactivate all of a tenant's feeds and run a refresh to remove its rows from every layer.

    For verification, returns `rows_before` and `rows_after` per table for each tenant that had rows.
    """
    warehouse.finish_rewrite(tables.TENANT_CONFIG)
    config_df = warehouse.read(tables.TENANT_CONFIG)
    active_flag = F.when(F.trim("tenant_id") == tenant_id, False).otherwise(
        F.col("active_flag")
    )
    updated_config_df = config_df.withColumn("active_flag", active_flag)
    # Fail before overwriting the config if no active feeds would remain.
    load_feeds(updated_config_df)

    before_df = count_rows_per_tenant(warehouse).withColumnRenamed(
        "count", "rows_before"
    )
    before_df = scratch.materialize(before_df)
    warehouse.rewrite(tables.TENANT_CONFIG, updated_config_df)
    refresh.refresh(warehouse, landing, clock, skip=skip)
    after_df = count_rows_per_tenant(warehouse).withColumnRenamed("count", "rows_after")
    return before_df.join(after_df, ["table_name", "tenant_id"], "left").fillna(
        0, ["rows_after"]
    )


def count_rows_per_tenant(warehouse: Warehouse) -> DataFrame:
    """Return the row `count` per `table_name` and trimmed `tenant_id` for the five layer tables."""
    tenant_id_dfs = [
        warehouse.read(table).select(F.lit(str(table)), F.trim("tenant_id"))
        for table in tables.LAYER_TABLES
    ]
    columns = ["table_name", "tenant_id"]
    return (
        reduce(DataFrame.union, tenant_id_dfs).toDF(*columns).groupBy(*columns).count()
    )
