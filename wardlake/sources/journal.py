"""Durable journal of completed job steps, used to resume interrupted runs."""

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import TYPE_CHECKING, Any

from wardlake.sources import files

if TYPE_CHECKING:
    from wardlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunJournal:
    """Run history of a warehouse job, stored as one JSON file per run and completed step."""

    warehouse: "Warehouse"
    job: str

    def record(self, run_id: str, step: str, **metadata: Any) -> None:
        """Mark `step` as completed for the run. Each step can be recorded only once."""
        files.create_text_file(
            self.warehouse.spark, self._entry(run_id, step), json.dumps(metadata)
        )

    def has(self, run_id: str, step: str) -> bool:
        """Return whether the run has completed `step`."""
        return files.exists(self.warehouse.spark, self._entry(run_id, step))

    def facts(self, run_id: str, step: str) -> dict[str, Any]:
        """Return the metadata recorded with `step`."""
        return json.loads(
            files.read_text(self.warehouse.spark, self._entry(run_id, step))
        )

    def next_run(self, first_step: str) -> str:
        """Return the next sequential ID for a run that will start by recording `first_step`."""
        return _format_run_name(self._count_runs(first_step) + 1)

    def latest_run(self, first_step: str) -> str | None:
        """Return the ID of the latest started run numbered by `next_run`, or None."""
        return (
            _format_run_name(count) if (count := self._count_runs(first_step)) else None
        )

    def _count_runs(self, first_step: str) -> int:
        """Count runs by exponential search, which relies on run numbers having no gaps."""

        def is_unused(run_number: int) -> bool:
            return not self.has(_format_run_name(run_number), first_step)

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _entry(self, run_id: str, step: str) -> str:
        return f"{self.warehouse.folder}/_journal/{self.job}/{run_id}/{step}.json"


def _format_run_name(run_number: int) -> str:
    return f"{run_number:08d}"
