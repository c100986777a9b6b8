"""The export job: write each tenant's masked admissions as CSV and verify by reading them back."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake import tables
from wardlake.functions.text import safe_folder_name
from wardlake.plans import access, publishing
from wardlake.sources import files
from wardlake.sources.frames import repartition_for_write
from wardlake.sources.scratch import materialize
from wardlake.sources.warehouse import Warehouse

# Multiline CSV files are not splittable on read, so keep them small.
MAX_RECORDS_PER_FILE = 1_000_000

# Quoting follows RFC 4180. Null is an empty field and the empty string is `""`.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class ExportError(RuntimeError):
    """Raised when the exported files do not reconcile with the source table."""


def get_export_folder(warehouse: Warehouse) -> str:
    """Return the export root folder, which is partitioned as `tenant=<id>/year=<admit year>`."""
    return f"{warehouse.folder}/exports/{tables.ADMISSIONS.name}"


def export(warehouse: Warehouse) -> int:
    """Overwrite the export and its manifest, and return the number of partitions.

    The manifest is computed from the exported files and is written only if it reconciles with the
    source table.
    """
    masked = access.redact_identifiers(
        publishing.build_admissions(warehouse.read(tables.VALID))
    )
    partition_cols = {
        "tenant": safe_folder_name(F.col("tenant_id")),
        "year": F.year("admit_datetime"),
    }
    folder = get_export_folder(warehouse)
    (
        repartition_for_write(masked.withColumns(partition_cols), list(partition_cols))
        .write.partitionBy(*partition_cols)
        .options(
            maxRecordsPerFile=MAX_RECORDS_PER_FILE, partitionOverwriteMode="static"
        )
        .options(**CSV_OPTIONS)
        .csv(folder, mode="overwrite")
    )

    file_manifest = materialize(
        manifest(read_export(warehouse.spark, folder, masked.schema))
    )
    entry_counts = (
        file_manifest.union(manifest(masked)).groupBy(*file_manifest.columns).count()
    )
    if unmatched := entry_counts.where("count <> 2").count():
        raise ExportError(
            f"{unmatched} manifest entries differ between the files and the table"
        )
    return warehouse.replace(tables.EXPORT_MANIFEST, file_manifest)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read exported CSV files so that every value round-trips unchanged."""
    # The reader distinguishes `""` from an empty field only if `nullValue` is set to a sentinel.
    reader = spark.read.schema(schema).options(
        nullValue=uuid.uuid4().hex, **CSV_OPTIONS
    )
    return reader.csv(
        files.escape_glob(folder), multiLine=True, recursiveFileLookup=True
    )


def manifest(published: DataFrame) -> DataFrame:
    """Compute control totals per tenant and admit year, chosen to detect common CSV corruption."""
    zero = F.lit(0)
    return published.groupBy(
        "tenant_id", F.year("admit_datetime").alias("admit_year")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("admit_datetime").alias("first_admit"),
        F.max("admit_datetime").alias("last_admit"),
        F.coalesce(F.sum("length_of_stay_days"), zero).alias("total_stay_days"),
        F.count_if(F.col("department").isNull()).alias("null_departments"),
        F.coalesce(F.sum(F.length("discharge_disposition")), zero).alias(
            "disposition_chars"
        ),
    )
