"""Test how often the ingestion stream lists landing files and how many tasks it uses."""

from tests.builders import write_tenant_config, write_landing_file, make_csv_line
from wardlake import tables
from wardlake.sources.landing import LandingArea
from wardlake.streaming import layers
from wardlake.streaming.runner import await_streams


def test_lists_files_once_without_one_task_per_file(
    spark, warehouse, landing, monkeypatch
):
    files_per_batch = 40 + 4 * spark.sparkContext.defaultParallelism
    write_tenant_config(warehouse, "north")
    for i in range(2 * files_per_batch):
        write_landing_file(landing, f"north/{i}.txt", make_csv_line())
    list_calls = []
    list_arrivals = LandingArea.list_arrivals
    monkeypatch.setattr(
        LandingArea,
        "list_arrivals",
        lambda *a: list_calls.append(a) or list_arrivals(*a),
    )

    (query,) = layers.ingest_files(warehouse, landing, files_per_batch=files_per_batch)
    is_in_caller_session = spark.streams.get(query.id) is not None
    await_streams([query])

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < files_per_batch
    assert len(list_calls) == 1 and is_in_caller_session
    assert warehouse.read(tables.RAW).count() == 2 * files_per_batch
