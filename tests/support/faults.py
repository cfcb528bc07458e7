"""Fault injection helpers."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

# Where Hadoop's committer keeps the output of a finished task until its job commits.
ORPHANED_TASK_PATH = "_temporary/0/task_202401050000000000000000000000000_0001_m_000000"


def fail_once_after(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    method_name: str,
    fail_on_call: int = 1,
) -> None:
    """Patch a method to raise once, immediately after call number `fail_on_call` completes."""
    original = getattr(target, method_name)
    results = []

    def call_then_fail(*args: object, **kwargs: object) -> None:
        results.append(original(*args, **kwargs))
        if len(results) == fail_on_call:
            raise OSError("failure made up for the test")

    monkeypatch.setattr(target, method_name, call_then_fail)


def fail_next_write_before_commit(
    monkeypatch: pytest.MonkeyPatch, directory: Path
) -> None:
    """Simulate a killed job: fail the next Parquet write under `directory` after task commit but before job commit."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer: DataFrameWriter, path: str, **options: object) -> None:
        if not Path(path).is_relative_to(directory):
            return original_write(writer, path, **options)
        monkeypatch.setattr(DataFrameWriter, "parquet", original_write)
        original_write(writer, f"{path}/{ORPHANED_TASK_PATH}", **options)
        raise OSError("failure made up for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
