"""A namespace of tables that jobs overwrite, upsert into or append to.

Writes use dynamic partition overwrite: Spark stages the new files and commits them only after all
tasks succeed. A failed job therefore leaves the old rows readable, and writes are idempotent.
Unpartitioned tables are stored as a single partition to get the same behaviour. The commit is not
transactional, and each table must have only one writer.

Upserts are merge-on-read: changes are appended as `revisions`, which `compact` later merges in.
"""

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlake.operators.joins import KeySet
from wardlake.operators.schema_check import require_schema
from wardlake.session import run_concurrently
from wardlake.sources import catalog, files, layout, revisions
from wardlake.sources.frames import (
    repartition_for_write,
    estimate_size_bytes,
    create_local_dataframe,
)
from wardlake.sources.journal import RunJournal
from wardlake.sources.layout import (
    BATCH_PARTITION_COLUMN,
    UNPARTITIONED_COLUMN,
    Layout,
    LayoutError,
    Partitioning,
)

DEFAULT_PARTITIONING = (Partitioning.TENANT,)
RESTRICTED_LAYER = "restricted"

_STAGED, _APPLIED = "staged", "applied"


@dataclass(frozen=True)
class Table:
    """A namespace-independent table identifier and the partitioning schemes the table supports.

    A `restricted` table is registered in a separate database, freeing its name for a masked view.
    """

    layer: str
    name: str
    partitionings: tuple[Partitioning, ...] = ()
    restricted: bool = False

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def beside(self, suffix: str) -> "Table":
        """Return the auxiliary table `<name>__<suffix>` in the same layer."""
        return Table(self.layer, f"{self.name}__{suffix}", restricted=self.restricted)


class MissingTableError(LookupError):
    """Raised when a table has been neither written nor attached."""


class Warehouse:
    """The tables of one environment, stored at `<root>/<namespace>/<layer>/<name>`.

    Tables are registered in the catalog as `<namespace>_<layer>.<name>` and partitioned by the
    schemes in `partition_by` that they support; see `layout`. `file_format` is `parquet` or `orc`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str,
        partition_by: Collection[Partitioning] = DEFAULT_PARTITIONING,
        file_format: str = "parquet",
    ):
        if not re.fullmatch("[a-z][a-z0-9_]*", namespace):
            raise ValueError(
                f"a namespace must be a lower-case identifier, not {namespace!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.folder = files.qualify(spark, f"{root}/{namespace}")
        self.partition_by = frozenset(partition_by)
        self.file_format = file_format
        self._attached: dict[Table, str] = {}
        self._schemas: dict[Table, StructType] = {}

    def path(self, table: Table) -> str:
        """Return the directory the table is written to."""
        return f"{self.folder}/{table.layer}/{table.name}"

    def name(self, table: Table) -> str:
        """Return the qualified catalog name of the unmasked table."""
        return f"{self.namespace}_{_get_catalog_layer(table)}.{table.name}"

    def create_layer(self, layer: str) -> str:
        """Create the layer's catalog database if it does not exist, and return its name."""
        database = f"{self.namespace}_{layer}"
        catalog.create_database(self.spark, database, f"{self.folder}/_catalog/{layer}")
        return database

    def attach(self, table: Table, path: str, schema: StructType) -> None:
        """Attach external files as `table`. They must have the columns of `schema`.

        Writes go to a working copy and never modify the external files.
        """
        require_schema(
            self.spark.read.load(files.escape_glob(path), self.file_format), schema
        )
        self._attached[table] = files.qualify(self.spark, path)
        self._schemas[table] = schema

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written or attached."""
        return table in self._attached or bool(self._stored_layout(table))

    def read(self, table: Table, scope: Collection[str] | None = None) -> DataFrame:
        """Read the current rows. `scope` limits the partitions unless the table is attached."""
        base_df = self._scan(table, scope)
        if (revisions_df := self._revisions(table)) is None:
            return base_df
        is_large = estimate_size_bytes(revisions_df) > revisions.SIFTED_BYTES
        if scope is not None:
            revisions_df = layout.filter_to_scope(
                revisions_df, self._layout(table), scope
            )
        merge = revisions.sifted_present_rows if is_large else revisions.present_rows
        return merge(base_df, revisions_df, self._key(table))

    def lookup(self, table: Table, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the current rows that match `keys_df` on `key`, filtering during the scan."""
        self.finish_rewrite(table)
        key_set = KeySet.of(keys_df, key)
        base_df = key_set.matching(
            self._scan(table, self.scope_of(table, key_set.keys))
        )
        if (revisions_df := self._revisions(table)) is None:
            return base_df
        return revisions.present_rows(
            base_df, key_set.matching(revisions_df), self._key(table)
        )

    def scope_of(self, table: Table, df: DataFrame) -> list[str] | None:
        """Return the partition paths for the rows in `df`, or None if `table` is unpartitioned."""
        partition_exprs = self._layout(table)
        return (
            None
            if UNPARTITIONED_COLUMN in partition_exprs
            else layout.scope_of(df, partition_exprs)
        )

    def scope_of_tenants(self, tenants_df: DataFrame) -> list[str]:
        """Return the partition path of each `tenant_id`, valid for any tenant-partitioned table."""
        by_tenant = Partitioning.TENANT
        if by_tenant not in self.partition_by:
            raise LayoutError(
                f"namespace {self.namespace} is not partitioned by tenant"
            )
        return layout.scope_of(tenants_df, {by_tenant.value: by_tenant.expression()})

    def replace(
        self, table: Table, df: DataFrame, scope: Collection[str] | None = None
    ) -> int:
        """Replace the table's rows and schema, and return the number of rows written.

        With `scope`, only those partitions are replaced, and every row of `df` must belong to them.
        """
        if scope is None:
            self.finish_rewrite(table)
        else:
            self.compact(table)
        return self._supersede(table, df, scope)

    def rewrite(
        self, table: Table, df: DataFrame, scope: Collection[str] | None = None
    ) -> None:
        """Overwrite rows with data derived from the same table, and drop its revisions.

        The data cannot be recomputed if the commit is interrupted, so it is kept in a staging
        table until the journal marks the rewrite as applied.
        """
        self._overwrite(
            table.beside("pending"), df, {UNPARTITIONED_COLUMN: F.lit("all")}, None
        )
        journal = self._rewrites(table)
        journal.record(journal.next_run(_STAGED), _STAGED, scope=scope and list(scope))
        self.finish_rewrite(table)

    def finish_rewrite(self, table: Table) -> None:
        """Complete a staged or interrupted `rewrite`. Writes and lookups call this first."""
        journal = self._rewrites(table)
        staging_table = table.beside("pending")
        if (run_id := journal.latest_run(_STAGED)) and not journal.has(
            run_id, _APPLIED
        ):
            staged_df = self._scan(staging_table)
            self._supersede(table, staged_df, journal.facts(run_id, _STAGED)["scope"])
            journal.record(run_id, _APPLIED)
            self._clear(self.path(staging_table), staged_df.schema)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Delete the keys in `delete`, then upsert `df` by `key`.

        Key comparison is null-safe. Existing rows are not read or rewritten. Disable `rebalance`
        to avoid a shuffle when the partitions of `df` already produce reasonably sized files.
        """
        self.finish_rewrite(table)
        if not self.exists(table):
            self.replace(table, df)
            return
        if table in self._attached:
            self.replace(table, self.read(table))
        if self._stored_layout(table) != list(self._layout(table)):
            raise LayoutError(f"{self.name(table)} is stored in another layout")
        if (stored_key := self._key(table)) is None:
            files.create_text_file(
                self.spark, self._key_file(table), json.dumps(list(key))
            )
        elif stored_key != list(key):
            raise ValueError(
                f"{self.name(table)} has revisions by {', '.join(stored_key)}"
            )

        revisions_table = table.beside("revisions")
        batch_id = len(self._partitions(revisions_table, None)) + 1
        batch_df = revisions.build_revision(df, key, delete)
        self.write_batch(
            revisions_table,
            batch_df.hint("rebalance") if rebalance else batch_df,
            batch_id,
        )
        self.register(table, [])

    def compact(self, table: Table) -> bool:
        """Merge revisions into the affected partitions, and return whether there were any."""
        self.finish_rewrite(table)
        if not self.exists(revisions_table := table.beside("revisions")):
            return False
        scope = self.scope_of(table, self._scan(revisions_table))
        self.rewrite(table, self.read(table, scope), scope)
        return True

    def write_batch(
        self,
        table: Table,
        df: DataFrame,
        batch_id: int | str,
        month_of: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> int:
        """Append `df` as a batch, overwriting any existing batch with the same `batch_id`.

        If `month_of` names a time column, the table is partitioned by its month first. Each file is
        sorted by `sort_by`, so filters on those columns can skip non-matching pages.
        """
        partition_exprs = {BATCH_PARTITION_COLUMN: F.lit(str(batch_id))}
        batch_glob = layout.batch_partition(batch_id)
        if month_of:
            by_month = Partitioning.MONTH
            partition_exprs = {
                by_month.value: by_month.expression(month_of),
                **partition_exprs,
            }
            batch_glob = f"{by_month.value}=*/{batch_glob}"
        row_count, written_paths = self._overwrite(
            table, df, partition_exprs, [batch_glob], sort_by
        )
        self.register(table, written_paths)
        return row_count

    def read_batch(self, table: Table, batch_id: int | str) -> DataFrame:
        """Read the rows written under `batch_id`."""
        return self._scan(table, [layout.batch_partition(batch_id)])

    def read_other_batches(self, table: Table, batch_id: int | str) -> DataFrame:
        """Read all batches except `batch_id`, which does not have to exist."""
        return (
            self._files(table)
            .where(F.col(BATCH_PARTITION_COLUMN) != str(batch_id))
            .drop(BATCH_PARTITION_COLUMN)
        )

    def register(self, table: Table, scope: Collection[str] | None = None) -> None:
        """Update the table's catalog entries, registering all partitions or those in `scope`.

        Writes call this automatically. With a non-persistent catalog, call it in each new session.
        """
        name = self.name(table)
        schema = self._schema(table)
        partition_columns = []
        if table in self._attached:
            location = self._attached[table]
        elif (stored_layout := self._stored_layout(table)) == [UNPARTITIONED_COLUMN]:
            location = f"{self.path(table)}/{UNPARTITIONED_COLUMN}=all"
        else:
            location = self.path(table)
            partition_columns = stored_layout

        self.create_layer(_get_catalog_layer(table))
        has_revisions = self.exists(revisions_table := table.beside("revisions"))
        needs_view = has_revisions or Partitioning.TENANT.value in partition_columns
        physical_name = self.name(table.beside("files")) if needs_view else name
        storage = self.file_format, location, partition_columns
        is_new = catalog.define_table(self.spark, physical_name, schema, *storage)
        if partition_columns:
            partitions = self._partitions(table, None if is_new else scope)
            catalog.add_partitions(self.spark, physical_name, partitions)
        if needs_view:
            query = f"SELECT {', '.join(layout.build_select_exprs(schema.names, partition_columns))} FROM {physical_name}"
            if has_revisions:
                self.register(revisions_table, [])
                sources = f"({query})", self.name(revisions_table)
                query = revisions.build_current_rows_sql(
                    *sources, schema.names, self._key(table)
                )
            catalog.define_view(self.spark, name, schema, query)

    def _layout(self, table: Table) -> Layout:
        schemes = [
            scheme for scheme in table.partitionings if scheme in self.partition_by
        ]
        return {scheme.value: scheme.expression() for scheme in schemes} or {
            UNPARTITIONED_COLUMN: F.lit("all")
        }

    def _stored_layout(self, table: Table) -> list[str]:
        directory = self.path(table)
        partition_columns = []
        while child := files.find_child(self.spark, directory, containing="="):
            directory = f"{directory}/{child}"
            partition_columns.append(child.partition("=")[0])
        return partition_columns

    def _partitions(self, table: Table, scope: Collection[str] | None) -> list[str]:
        """Return the existing partitions in `scope` without listing the others."""
        levels = [f"{column}=*" for column in self._stored_layout(table)]
        prefixes = [[]] if scope is None else [path.split("/") for path in scope]
        if not levels or not prefixes:
            return []
        if [re.sub("=.*", "=*", level) for level in prefixes[0]] != levels[
            : len(prefixes[0])
        ]:
            raise LayoutError(f"{self.name(table)} is stored as {'/'.join(levels)}")
        patterns = ",".join(
            "/".join(prefix + levels[len(prefix) :]) for prefix in prefixes
        )
        return files.glob(self.spark, self.path(table), f"{{{patterns}}}")

    def _rewrites(self, table: Table) -> RunJournal:
        return RunJournal(self, f"rewrite/{table}")

    def _key_file(self, table: Table) -> str:
        return f"{self.path(table.beside('revisions'))}/_key.json"

    def _key(self, table: Table) -> list[str] | None:
        if not files.exists(self.spark, path := self._key_file(table)):
            return None
        return json.loads(files.read_text(self.spark, path))

    def _schema(self, table: Table) -> StructType:
        if table not in self._schemas:
            if not self.exists(table):
                raise MissingTableError(f"{self.name(table)} has not been written yet")
            reader = self.spark.read.format(self.file_format).option(
                "recursiveFileLookup", True
            )
            self._schemas[table] = reader.load(
                files.escape_glob(self.path(table))
            ).schema
        return self._schemas[table]

    def _files(self, table: Table, scope: Collection[str] | None = None) -> DataFrame:
        """Read the table's base files, including partition columns, without applying revisions."""
        reader = self.spark.read.format(self.file_format)
        schema = self._schema(table)
        if table in self._attached:
            return reader.schema(schema).load(files.escape_glob(self._attached[table]))
        partition_fields = [
            StructField(name, StringType()) for name in self._stored_layout(table)
        ]
        schema = StructType([*schema, *partition_fields])
        root = self.path(table)
        paths = [root]
        if scope is not None:
            paths = [
                f"{root}/{partition}" for partition in self._partitions(table, scope)
            ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return reader.schema(schema).load(
            list(map(files.escape_glob, paths)), basePath=root
        )

    def _scan(self, table: Table, scope: Collection[str] | None = None) -> DataFrame:
        df = self._files(table, scope)
        return df.selectExpr(
            layout.build_select_exprs(self._schema(table).names, df.columns)
        )

    def _revisions(self, table: Table) -> DataFrame | None:
        revisions_table = table.beside("revisions")
        return self._files(revisions_table) if self.exists(revisions_table) else None

    def _supersede(
        self, table: Table, df: DataFrame, scope: Collection[str] | None
    ) -> int:
        """Overwrite the partitions in `scope` with `df` and clear all revisions."""
        row_count, written_paths = self._overwrite(
            table, df, self._layout(table), scope
        )
        if self.exists(revisions_table := table.beside("revisions")):
            self._clear(self.path(revisions_table), df.schema)
        self.register(table, written_paths)
        return row_count

    def _overwrite(
        self,
        table: Table,
        df: DataFrame,
        partition_exprs: Layout,
        scope: Collection[str] | None,
        sort_by: Sequence[str] = (),
    ) -> tuple[int, set[str]]:
        """Overwrite `scope` with `df`, returning the row count and the partitions written."""
        stored_layout = self._stored_layout(table)
        layout_changed = stored_layout not in ([], list(partition_exprs))
        if scope is not None and (layout_changed or table in self._attached):
            raise LayoutError(
                f"{self.name(table)} is not stored by {', '.join(partition_exprs)}"
            )
        replaced_paths = (
            set() if layout_changed else set(self._partitions(table, scope))
        )

        partitioned_df = df.withColumns(partition_exprs)
        observation = Observation()
        if any(scheme.value in partition_exprs for scheme in Partitioning):
            partitioned_df = repartition_for_write(
                partitioned_df, list(partition_exprs)
            )
        paths = F.collect_set(
            layout.partition_path({name: F.col(name) for name in partition_exprs})
        )
        observed_df = partitioned_df.observe(
            observation, F.count("*").alias("rows"), paths.alias("paths")
        )
        if sort_by:
            # This replaces the writer's implicit sort on the partition columns.
            observed_df = observed_df.sortWithinPartitions(*partition_exprs, *sort_by)
        # Only a layout change needs a static overwrite, as it cannot be committed per partition.
        mode = "static" if layout_changed else "dynamic"
        writer = observed_df.write.partitionBy(*partition_exprs).option(
            "partitionOverwriteMode", mode
        )
        writer.save(self.path(table), self.file_format, "overwrite")

        # Dynamic overwrite replaces only partitions that received rows, so truncate the rest. A new
        # table with no rows gets an empty partition to persist its schema.
        written_paths = set(observation.get["paths"])
        if not written_paths and stored_layout != list(partition_exprs):
            replaced_paths.add(
                "/".join(
                    f"{name}={0 if name == BATCH_PARTITION_COLUMN else 'all'}"
                    for name in partition_exprs
                )
            )
        self._empty(table, replaced_paths - written_paths, df.schema)

        self._attached.pop(table, None)
        self._schemas[table] = df.schema
        return observation.get["rows"], written_paths

    def _empty(self, table: Table, stale_paths: set[str], schema: StructType) -> None:
        """Truncate stale partitions. A fully stale tenant is cleared at once, not per month."""

        def truncate(partition: str, clear_parent: bool = False) -> None:
            if clear_parent:
                self._clear(f"{self.path(table)}/{partition.partition('/')[0]}", schema)
            empty_df = create_local_dataframe(self.spark, [], schema)
            empty_df.write.save(
                f"{self.path(table)}/{partition}", self.file_format, "overwrite"
            )

        tasks = []
        for parent in {
            partition.partition("/")[0] for partition in stale_paths if "/" in partition
        }:
            if (
                children := set(self._partitions(table, [parent]))
            ) and children <= stale_paths:
                tasks.append(partial(truncate, min(children), clear_parent=True))
                stale_paths = stale_paths - children
        run_concurrently(
            self.spark,
            tasks + [partial(truncate, partition) for partition in stale_paths],
        )

    def _clear(self, directory: str, schema: StructType) -> None:
        """Remove all partitions under `directory` with an empty static overwrite."""
        empty_df = create_local_dataframe(self.spark, [], schema).withColumn(
            UNPARTITIONED_COLUMN, F.lit("all")
        )
        writer = empty_df.write.partitionBy(UNPARTITIONED_COLUMN).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(directory, self.file_format, "overwrite")


def _get_catalog_layer(table: Table) -> str:
    return RESTRICTED_LAYER if table.restricted else table.layer
