"""A write-ahead log that records which steps a job has started and finished."""

from typing import Any

from pyspark.sql import SparkSession

from waybill.folder import Folder


class WriteAheadLog:
    """A log of numbered steps, each recorded with its plan before it runs, then marked finished.

    A step that started but did not finish was interrupted and can be replayed from its plan.
    Only one job may write to the log at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def begin(self, step: int, plan: Any = None) -> None:
        """Record a step and its plan. Fails if another run has already started the same step."""
        self._folder.write_json(f"{step}.begun", plan)

    def finish(self, step: int) -> None:
        self._folder.write_json(f"{step}.finished", None)

    def plan(self, step: int) -> Any:
        """Return the plan recorded when the step started."""
        return self._folder.read_json(f"{step}.begun")

    def is_begun(self, step: int) -> bool:
        return self._folder.exists(f"{step}.begun")

    def is_finished(self, step: int) -> bool:
        return self._folder.exists(f"{step}.finished")

    def last_begun(self) -> int:
        """Return the last started step, counting sequentially from 1, or 0 for an empty log."""
        return self._folder.last_number(".begun")

    def interrupted(self) -> int | None:
        """Return the last started step (counting from 1) if it is unfinished, otherwise None."""
        step = self.last_begun()
        return step if step and not self.is_finished(step) else None
