"""Schemas, column lists and keys for the admission tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Landing file fields, in the order hospitals export them.
FILE_FIELDS = [
    "source_file_tenant_id",
    "mrn",
    "patient_first_name",
    "patient_last_name",
    "date_of_birth",
    "gender",
    "admit_datetime",
    "discharge_datetime",
    "admit_type",
    "department",
    "attending_provider_id",
    "admit_diagnosis_code",
    "discharge_diagnosis_code",
    "discharge_disposition",
    "length_of_stay_days",
]

RECORD_COLUMNS = ["tenant_id", "tenant_name", *FILE_FIELDS, "source_path", "ingest_ts"]
LINEAGE_COLUMNS = ["source_file_tenant_id", "source_path", "ingest_ts"]
PUBLISHED_COLUMNS = [name for name in RECORD_COLUMNS if name not in LINEAGE_COLUMNS]
CATEGORY_COLUMNS = ["admit_type", "department", "discharge_disposition"]

# Medical record numbers (MRNs) are not unique across hospitals, so every key starts with tenant_id.
PATIENT_KEY = ["tenant_id", "mrn"]
STAY_KEY = [*PATIENT_KEY, "admit_datetime"]


def _build_schema(columns: list[str], **column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, column_types.get(name, StringType())) for name in columns]
    )


FILE_SCHEMA = _build_schema(FILE_FIELDS)
RAW_SCHEMA = _build_schema(RECORD_COLUMNS, ingest_ts=TimestampNTZType())
VALID_SCHEMA = _build_schema(
    RECORD_COLUMNS,
    date_of_birth=DateType(),
    admit_datetime=TimestampNTZType(),
    discharge_datetime=TimestampNTZType(),
    length_of_stay_days=IntegerType(),
    ingest_ts=TimestampNTZType(),
)
TENANT_CONFIG_SCHEMA = _build_schema(
    ["tenant_id", "display_name", "source_path", "source_type", "active_flag"],
    active_flag=BooleanType(),
)
LANDING_LINES_SCHEMA = _build_schema(
    ["file_path", "line_no", "line_text", "landed_ts"],
    line_no=LongType(),
    landed_ts=TimestampNTZType(),
)
GROUP_MEMBERS_SCHEMA = _build_schema(["principal", "group_name"])
COLUMN_MASKS_SCHEMA = _build_schema(
    ["table_schema", "table_name", "column_name", "mask_name"]
)
