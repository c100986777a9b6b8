"""Definitions of all tables that the jobs read or write, grouped by layer."""

from wardlake.sources.layout import Partitioning
from wardlake.sources.warehouse import Table

_TENANT_PARTITIONING = (Partitioning.TENANT,)
_TENANT_MONTH_PARTITIONING = (Partitioning.TENANT, Partitioning.MONTH)

TENANT_CONFIG = Table("control", "tenant_config")
REFRESHED_FILES = Table("control", "refreshed_files")
LOADED_FILES = Table("control", "loaded_files")
WITHDRAWN_FILES = Table("control", "withdrawn_files")

GROUP_MEMBERS = Table("governance", "group_members")
COLUMN_MASKS = Table("governance", "column_masks")

RAW = Table("bronze", "csv_admission_raw", _TENANT_PARTITIONING)
REJECTED_LINES = Table("bronze", "csv_admission_rejects")

VALID = Table("silver", "csv_admission_valid", _TENANT_MONTH_PARTITIONING)
QUARANTINE = Table("silver", "csv_admission_quarantine", _TENANT_MONTH_PARTITIONING)
CURRENT = Table("silver", "csv_admission_current", _TENANT_MONTH_PARTITIONING)
HISTORY = Table("silver", "csv_admission_history", _TENANT_MONTH_PARTITIONING)
MERGE_LOG = Table("silver", "csv_admission_merge_log")
CATEGORY_MAP = Table("silver", "category_map")

ADMISSIONS = Table(
    "gold", "csv_admissions", _TENANT_MONTH_PARTITIONING, restricted=True
)
METRICS = Table("gold", "csv_admission_metrics", _TENANT_PARTITIONING)
MONTHLY_TOTALS = Table("gold", "csv_admission_monthly_totals", _TENANT_PARTITIONING)
CHANGE_FEED = Table("gold", "csv_admission_changes")
PATIENTS = Table("gold", "patients", _TENANT_PARTITIONING)
PERSONS = Table("gold", "patient_persons", _TENANT_PARTITIONING)
PATIENT_MATCHES = Table("gold", "patient_matches")
PATIENT_SKETCHES = Table("gold", "monthly_patient_sketches")
SEGMENT_PROFILES = Table("gold", "patient_segment_profiles")
FORECAST = Table("gold", "admission_forecast")
PSEUDONYMIZED = Table("gold", "pseudonymized_admissions", _TENANT_PARTITIONING)
EXPORT_MANIFEST = Table("gold", "export_manifest")

TENANT_MISMATCHES = Table("audit", "tenant_mismatches")
ROWS_PER_FILE = Table("audit", "rows_per_file")
DUPLICATE_RAW_KEYS = Table("audit", "repeated_raw_keys")
DUPLICATE_STAYS = Table("audit", "repeated_stays")
UNPARSED_BIRTH_DATES = Table("audit", "unparsed_birth_dates")
UNPARSED_ADMIT_TIMES = Table("audit", "unparsed_admit_times")
ERROR_FREQUENCY = Table("audit", "error_frequency")

ERROR_RATES = Table("monitor", "error_rates")
FEED_SILENCES = Table("monitor", "feed_silences")
READMISSION_ALERTS = Table("monitor", "readmission_alerts", _TENANT_MONTH_PARTITIONING)
STAY_EVENTS = Table("monitor", "stay_events")
STAY_VERSIONS = Table("monitor", "stay_versions", _TENANT_MONTH_PARTITIONING)
OPEN_STAYS = Table("monitor", "open_stays")
AWAITING_DISCHARGE = Table("monitor", "awaiting_discharge")

# The tables that a refresh rebuilds, in order.
LAYER_TABLES = (RAW, VALID, QUARANTINE, ADMISSIONS, METRICS)
