"""Tests for the CLI, where each job reopens the warehouse."""

from tests.builders import (
    list_data_files,
    write_landing_file,
    make_csv_line,
    write_snapshot,
)
from wardlake import tables
from wardlake.cli import main
from wardlake.jobs import mask


def test_pipeline_jobs_pass_data_through_tables(warehouse, landing, tmp_path, capsys):
    write_snapshot(
        tmp_path, tenant_config=[("north", "North", "north", "csv_admission", True)]
    )
    write_landing_file(
        landing,
        "north/a.txt",
        make_csv_line(),
        make_csv_line(),
        make_csv_line(mrn=None),
    )
    for command in (
        ["import", "tenant_config", str(tmp_path / "tenant_config.parquet")],
        [
            "ingest",
            "--landing",
            landing.root,
            "--clock",
            "2024-06-01",
            "--partition-by",
            "month",
        ],
        ["curate", "--strict"],
        ["publish"],
        ["mask"],
    ):
        main(
            [
                *command,
                "--root",
                str(tmp_path / "lake"),
                "--namespace",
                warehouse.namespace,
            ]
        )

    assert "read=3, removed=1, valid=1, quarantined=1" in capsys.readouterr().out
    (row,) = mask.read_as_principal(warehouse, tables.ADMISSIONS, "visitor").collect()
    assert (row.tenant_name, row.mrn) == ("North", "REDACTED")
    (path,) = list_data_files(warehouse, tables.ADMISSIONS)
    assert path.parent.name == "month_part=2024-03-01"


def test_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(["query", "mask_audit", odd_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first() == (
        "mrn",
        "mask_string",
    )
