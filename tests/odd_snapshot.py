"""Generate a test snapshot dominated by edge cases.

All data is synthetic, including the people and the deliberately corrupted text. Values are drawn
from small pools so that ties, duplicates and boundary values occur naturally. One placeholder
patient acts as a hot key, accounting for a third of the stays.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import make_raw_row, make_valid_row, write_snapshot
from wardlake.schemas import FILE_FIELDS, STAY_KEY

TENANT_CONFIG_ROWS = [
    ("hosp07", "Seven", "in/seven", "csv_admission", True),
    (" hosp07", " Seven ", "in/seven [b]/", "csv_admission", True),
    ("b", None, "in/b", "csv_admission", True),
    ("b", None, "in/b", "csv_admission", True),
    ("Ü/1", "Über", "in/_ü,{1}+%20", "csv_admission", True),
    ("shares", "Shares", "in/b/", "csv_admission", True),
    ("nested", "Nested", "in/b/year=2024", "csv_admission", True),
    ("idle", "Idle", "in/idle", "csv_admission", True),
    ("lost", "Lost", None, "csv_admission", True),
    ("off", "Off", "in/off", "csv_admission", False),
    ("unset", "Unset", "in/unset", "csv_admission", None),
    ("other", "Other", "in/seven2", "CSV_Admission", True),
]
GROUP_MEMBER_ROWS = [
    ("clinician", "phi_authorized_users"),
    ("clinician", "phi_authorized_users"),
    ("analyst", "PHI_authorized_users"),
    ("analyst ", "phi_authorized_users"),
    ("Visitor", "phi_authorized_users"),
]
MASK_BINDING_ROWS = [
    ("silver", "csv_admission_quarantine", "mrn", "mask_string"),
    ("silver", "csv_admission_quarantine", "date_of_birth", "mask_string"),
    ("silver", "csv_admission_quarantine", "gender", "mask_date"),
    ("silver", "csv_admission_quarantine", "admit_datetime", "mask_date"),
    ("silver", "csv_admission_quarantine", "department", "no_such_mask"),
    ("silver", "csv_admission_quarantine", "ADMIT_TYPE", "mask_string"),
    ("gold", "csv_admissions", "mrn", "mask_string"),
    ("Gold", "csv_admissions", "gender", "mask_string"),
]

_FOLDERS = [
    *("in/seven", "in/seven [b]", "in/b", "in/_ü,{1}+%20", "in/b/year=2024"),
    *("in/b/old", "in/off", "in/unset", "in/seven2", "in/seven/.."),
]
_INGESTED_FILE_NAMES = [
    "batch_9.txt",
    "batch_10.txt",
    "a b (1)+[2]%41~é.txt",
    "10:30.txt",
]
_SKIPPED_FILE_NAMES = ["_a=b.txt", ".hidden.txt", "upper.TXT", "a.txt.tmp"]

_TENANTS = ["hosp07", "b", "Ü/1"]
_FIRST_NAMES = ["Ada", "ADA", "Adá", "Aida", "Борис", "", None]
_LAST_NAMES = ["Testwood", "Testwod", "O'Mock, Jr", 'Said "Sid"', "Li", "", None]
_BIRTH_DATES = [
    date(1900, 1, 1),
    date(1948, 2, 29),
    date(1980, 3, 5),
    date(2021, 3, 14),
    None,
]
_DIAGNOSIS_CODES = ["I10", "I10.1", "E11.9", "C4A.0", "S72.001A", "J18", "", None]
_DEPARTMENTS = [
    *["Cardiology"] * 20,
    *["Ear, Nose"] * 9,
    "cardiology",
    "\tICU ",
    "",
    None,
]
_DISPOSITIONS = [
    *["Home"] * 20,
    'Home - ask TESTWOOD, "M0003"',
    "a\\b",
    "#1 \U0001f3e5",
    "",
    None,
]

# This time falls in New York's DST gap. Stay timestamps are offset from it in six-hour steps.
_START = datetime(2021, 3, 14, 2, 30)
_STEP = timedelta(hours=6)

_DIRTY_VALUES = {
    "tenant_id": [" b ", "B"],
    "source_file_tenant_id": [None, "HOSP07", " b", "nobody"],
    "mrn": [None, " ", " M0001 ", "M0001\t"],
    "date_of_birth": [
        " ",
        "1980-3-5",
        "30-02-1980",
        " 1980-03-05",
        "1980/03/05",
        "2999-01-01",
    ],
    "gender": [" ", " f ", "x", "Male", "female "],
    "admit_datetime": [None, " ", "2021-03-14", "2021-03-14T02:30", "14-03-2021 24:00"],
    "discharge_datetime": ["pending", "2001-01-01 00:00", "2021-06-01 10:00:60"],
    "admit_diagnosis_code": ["i10", "I10.", "I10.12345", " I10 "],
    "discharge_diagnosis_code": ["E119", "e11.9", " "],
    "length_of_stay_days": ["x", "3.5", " 4\t", "+2", "99999999999", " ", "٣"],
}


def write_edge_case_snapshot(output_dir: Path, seed: int = 0) -> None:
    """Write the snapshot's tables to `output_dir`."""
    rng = random.Random(seed)
    stays = list(
        {_key(row): row for row in (_generate_stay(rng) for _ in range(900))}.values()
    )
    write_snapshot(
        output_dir,
        tenant_config=TENANT_CONFIG_ROWS,
        landing_lines=_generate_landing_lines(rng, stays),
        admission_raw=_generate_raw_rows(rng, stays),
        admission_valid=stays[100:] + _make_boundary_stays(),
        group_members=GROUP_MEMBER_ROWS,
        column_masks=MASK_BINDING_ROWS,
    )


def _key(row: dict) -> tuple:
    return tuple(row[name] for name in STAY_KEY)


def _generate_stay(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 1 / 3
    tenant = "hosp07" if is_hot_key else rng.choice(_TENANTS)
    mrn = "UNKNOWN" if is_hot_key else f"M{rng.randrange(40):04d}"
    patient_rng = rng if is_hot_key or rng.random() < 0.05 else random.Random(mrn)
    admit_ts = _START + _STEP * rng.randrange(-400, 900)
    discharge_ts = admit_ts + _STEP * rng.choice([-1, 0, 1, 4, 4, 9, 30, 300])
    return make_valid_row(
        tenant_id=tenant,
        tenant_name=rng.choice([tenant.title()] * 9 + [None]),
        source_file_tenant_id=tenant.upper(),
        mrn=mrn,
        patient_first_name=patient_rng.choice(_FIRST_NAMES),
        patient_last_name=patient_rng.choice(_LAST_NAMES),
        date_of_birth=patient_rng.choice(_BIRTH_DATES),
        gender=patient_rng.choice(["F", "M", "U", None]),
        admit_datetime=admit_ts,
        discharge_datetime=rng.choice([discharge_ts] * 7 + [None]),
        admit_type=rng.choice(["Emergency"] * 30 + ["Elective"] * 9 + ["EMER", None]),
        department=rng.choice(_DEPARTMENTS),
        attending_provider_id=rng.choice(["P1", "P2", "P3", "p1", "P5", "", None]),
        admit_diagnosis_code=rng.choice(_DIAGNOSIS_CODES),
        discharge_diagnosis_code=rng.choice(_DIAGNOSIS_CODES),
        discharge_disposition=rng.choice(_DISPOSITIONS),
        length_of_stay_days=rng.choice([None, -1, 0, 1, 1, 1, 2, 2, 3, 7, 999]),
        source_path=f"{tenant}/batch_{rng.randrange(8, 12)}.txt",
        ingest_ts=_generate_load_time(rng),
    )


def _make_boundary_stays() -> list[dict]:
    midnight = datetime(2021, 5, 1)
    far_future = datetime(9999, 12, 31)
    return [
        make_valid_row(
            tenant_id="007", admit_datetime=datetime(2021, 1, 1, 0, 0, 0, 120000)
        ),
        make_valid_row(
            tenant_id="7",
            admit_datetime=midnight,
            discharge_datetime=datetime(2021, 7, 1),
        ),
        make_valid_row(
            tenant_id="7", admit_datetime=_START, discharge_datetime=midnight
        ),
        make_valid_row(
            tenant_id="", discharge_datetime=far_future, length_of_stay_days=2**31 - 1
        ),
        make_valid_row(
            tenant_id="b ",
            department=" padded ",
            discharge_disposition='two\nlines\r\n"\r\\',
        ),
    ]


def _generate_load_time(rng: random.Random) -> datetime:
    return datetime(2021, 1, 11) + timedelta(
        days=7 * rng.randrange(50), seconds=rng.randrange(2)
    )


def _to_raw_row(rng: random.Random, typed_row: dict) -> dict:
    date_format = rng.choice(["%Y-%m-%d", "%d-%m-%Y"])
    ts_format = date_format + rng.choice([" %H:%M", " %H:%M:%S"])
    formats = {
        "date_of_birth": date_format,
        "admit_datetime": ts_format,
        "discharge_datetime": ts_format,
    }
    formats["length_of_stay_days"] = "d"
    row = typed_row | {
        name: format(typed_row[name], spec)
        for name, spec in formats.items()
        if typed_row[name] is not None
    }
    for name in rng.sample(sorted(_DIRTY_VALUES), rng.choice([0, 0, 0, 1, 2])):
        row[name] = rng.choice(_DIRTY_VALUES[name])
    return row


def _generate_raw_rows(rng: random.Random, stays: list[dict]) -> list[dict]:
    rows = []
    for typed_row in rng.choices(stays[:400], k=800) + [stays[0]] * 400:
        other_stay = _generate_stay(rng)
        mutable_columns = [
            "department",
            "length_of_stay_days",
            "ingest_ts",
            "source_path",
        ]
        changes = {
            name: other_stay[name]
            for name in rng.sample(mutable_columns, rng.randrange(4))
        }
        rows.append(_to_raw_row(rng, typed_row | changes))
    tenant_b_rows = [row for row in rows if row["tenant_id"] == "b"][:40]
    rows += [
        row | {"tenant_id": "hosp07", "source_path": "hosp07/stray.txt"}
        for row in tenant_b_rows
    ]
    rows += [
        row | {"gender": "?", "source_path": "b/spoiled.txt"} for row in tenant_b_rows
    ]
    rows += [row | {"source_path": "b/cut.txt"} for row in tenant_b_rows[:36]]
    boundary_timestamps = ["2025-01-01 00:00:00", "2025-01-01 00:00:01"]
    return rows + [
        make_raw_row(admit_datetime=admit_ts, discharge_datetime=None)
        for admit_ts in boundary_timestamps
    ]


def _generate_landing_lines(rng: random.Random, stays: list[dict]) -> list[tuple]:
    arrival_times = [datetime(2024, month, 1) for month in (2, 5, 7, 9, 11)]
    paths = [f"{folder}/{name}" for folder in _FOLDERS for name in _INGESTED_FILE_NAMES]
    paths += [f"in/seven/{name}" for name in _SKIPPED_FILE_NAMES]
    files = {
        path: (
            rng.choice(arrival_times),
            [_to_csv_line(rng, row) for row in rng.choices(stays[:60], k=15)],
        )
        for path in paths
    }
    files["in/seven/again.txt"] = (
        arrival_times[1],
        [" ", *reversed(files[paths[0]][1])],
    )
    files["in/seven/last.txt"] = (datetime(2025, 1, 1), files[paths[1]][1] * 2)
    files["in/b/year=2024/blank.txt"] = (datetime(2024, 12, 31, 12), ["", " \t"])
    files["in/b/blank.txt"] = (arrival_times[0], [""])
    return [
        (path, line_number, line, arrival_ts - timedelta(days=len(lines) - line_number))
        for path, (arrival_ts, lines) in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _to_csv_line(rng: random.Random, typed_row: dict) -> str:
    row = _to_raw_row(rng, typed_row)
    quote_all = rng.random() < 0.2

    def format_field(text: str) -> str:
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    values = [row[name] or "" for name in FILE_FIELDS]
    invalid_rows = [
        values[:14],
        values[:2],
        [*values, ""],
        ["id", " MRN ", *FILE_FIELDS[2:]],
        ["  "],
    ]
    return ",".join(map(format_field, rng.choice([values] * 20 + invalid_rows)))
