"""Looking at the physical plans of a job."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|Sort .*\n.*Exchange SinglePartition"
)


def get_physical_plan(frame: DataFrame) -> str:
    """The physical plan as text; after an action on the frame, the one that really ran."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_scan_metric(frame: DataFrame, name: str) -> int:
    """A figure of the one scan of a frame that has no shuffle, after an action on the frame."""
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(name).value()


def assert_plan_scales(frame: DataFrame) -> None:
    """Assert no pairing without a key, no Python row by row, and no sort in a single task."""
    plan = get_physical_plan(frame)
    assert not _UNSCALABLE_PLAN_PATTERN.search(plan), plan


def check_written_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Hold every table and intermediate result that is written to the same standard."""
    write = DataFrameWriter.parquet

    def checked(writer: DataFrameWriter, path: str) -> None:
        assert_plan_scales(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked)


def record_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """A list that gets the plan of every later write, with the steps that the writer adds."""
    plans = []

    def recording(write: Callable[..., None]) -> Callable[..., None]:
        def recorded(writer: DataFrameWriter, path: str, **options: str) -> None:
            jvm = writer._spark._jvm
            state = writer._spark._jsparkSession.sessionState()
            command = writer._jwrite.format(write.__name__).saveCommand(
                jvm.scala.Some(path)
            )
            not_run = jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
            plans.append(state.executePlan(command, not_run).executedPlan().toString())
            write(writer, path, **options)

        return recorded

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, recording(getattr(DataFrameWriter, name))
        )
    return plans


def assert_written_unsorted(plans: list[str]) -> None:
    """Assert that rows were written, and that no task had to hold its rows to sort them first."""
    assert plans
    for plan in plans:
        assert "WriteFiles" in plan and not re.search(
            r"WriteFiles\n.*\bSort \[", plan
        ), plan
