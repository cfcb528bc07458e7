"""Where the jobs print their messages. The cluster's address and the messages are made up for the tests."""

import gzip
import io
import os
import socket
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, redirect_stdout
from pathlib import Path
from threading import Timer

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from smogline.plans.catalog import PLANS
from smogline.sinks.console import Console
from tests.support.records import make_dataframe

PRINTING_PLANS = [
    "consumer_group_lag",
    "poll_to_monitor_chain",
    "ingest_job",
    "ingest_restart",
    "poll_selected_locations",
    "monitor_job",
    "process_restart",
    "process_job",
]

NOTEBOOK_PLANS = [
    "ingest_job",
    "ingest_restart",
    "poll_selected_locations",
    "monitor_job",
    "process_restart",
    "process_job",
]

LARGE_PARTITION_SCRIPT = """
import io
from contextlib import redirect_stdout

from smogline.session import build_session
from smogline.sinks.console import Console

spark = build_session("local[1]", {"spark.driver.maxResultSize": "1m", "spark.log.level": "OFF"})
with redirect_stdout(io.StringIO()) as out:
    Console().show(spark.range(0, 50_000, 1, 1).selectExpr("sha2(string(id), 256) AS value"))
print(len(set(out.getvalue().splitlines())))
spark.stop()
"""

LONG_MESSAGES_SCRIPT = """
from smogline.session import build_session
from smogline.sinks.console import Console

spark = build_session("local[4]", {"spark.ui.showConsoleProgress": "false", "spark.log.level": "OFF"})
spark.sparkContext.master = "spark://cluster.invalid"
Console().show(spark.range(0, 400, 1, 4).selectExpr("repeat(concat('<', id, chr(233), '>'), 5000) AS value"))
spark.stop()
"""


@pytest.fixture
def executor_log(spark, tmp_path, monkeypatch):
    """Simulate a cluster session and return the file that captures task stdout."""
    log_path = tmp_path / "executor.log"
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_logging(df, func, schema):
        def run_task(batches):
            with log_path.open("a") as log_file, redirect_stdout(log_file):
                yield from func(batches)

        return map_in_arrow(df, run_task, schema)

    log_path.touch()
    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_logging)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid")
    return log_path


@pytest.mark.parametrize("name", PRINTING_PLANS)
def test_executors_print_all_messages_on_cluster(
    spark, odd, executor_log, monkeypatch, capsys, name
):
    original_show, expected = Console.show, []

    def spy_show(console, messages):
        expected.extend(f"{row.value}\n" for row in messages.collect())
        original_show(console, messages)

    monkeypatch.setattr(Console, "show", spy_show)
    PLANS[name](spark, odd.folder)
    assert not capsys.readouterr().out
    assert (
        sorted(executor_log.read_bytes().split(b"\n"))
        == sorted("".join(expected).encode().split(b"\n"))
        != [b""]
    )


def test_concurrent_tasks_do_not_interleave_long_messages():
    command = [sys.executable, "-c", LONG_MESSAGES_SCRIPT]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert not result.stdout
    lines = [line for line in result.stderr.splitlines() if line.startswith(b"<")]
    assert sorted(lines) == sorted(
        f"<{number}é>".encode() * 5000 for number in range(400)
    )


def test_gather_and_show_rows_print_on_driver_and_quiet_suppresses_output(
    spark, executor_log, capsys
):
    messages = make_dataframe(spark, [("a",)], "value STRING")
    Console(quiet=True).show(messages)
    Console(gather=True).show(messages)
    Console().show_rows(messages)
    assert (capsys.readouterr().out, executor_log.read_text()) == (
        'a\n{"value":"a"}\n',
        "",
    )


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the column names of every DataFrame fetched with `toLocalIterator`."""
    columns, dataframe_cls = [], type(spark.range(0))
    to_local_iterator = dataframe_cls.toLocalIterator

    def spy_to_local_iterator(df, **kwargs):
        columns.extend(df.columns)
        return to_local_iterator(df, **kwargs)

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", spy_to_local_iterator)
    return columns


@pytest.mark.parametrize("name", PRINTING_PLANS)
def test_tasks_print_all_messages_in_local_mode(
    spark, odd, fetched, tmp_path, monkeypatch, name
):
    original_show, expected = Console.show, []

    def spy_show(console, messages):
        expected.extend(f"{row.value}\n" for row in messages.collect())
        original_show(console, messages)

    monkeypatch.setattr(Console, "show", spy_show)
    with (tmp_path / "out").open("w") as out, redirect_stdout(out):
        PLANS[name](spark, odd.folder)
    assert "value" not in fetched
    assert (
        sorted((tmp_path / "out").read_bytes().split(b"\n"))
        == sorted("".join(expected).encode().split(b"\n"))
        != [b""]
    )


def test_driver_and_tasks_share_output_file_without_overwriting(
    spark, fetched, tmp_path
):
    with (tmp_path / "out").open("w") as out, redirect_stdout(out):
        print("before")
        Console().show(make_dataframe(spark, [("message",)], "value STRING"))
        print("after")
    assert ((tmp_path / "out").read_text(), fetched) == ("before\nmessage\nafter\n", [])


def test_local_tasks_do_not_interleave_long_messages_in_driver_pipe(
    spark, fetched, tmp_path
):
    messages = spark.range(0, 400, 1, 4).selectExpr(
        "repeat(concat('<', id, chr(233), '>'), 5000) AS value"
    )
    with (
        (tmp_path / "out").open("w") as out,
        subprocess.Popen(
            ["cat"], stdin=subprocess.PIPE, stdout=out, text=True
        ) as reader,
        redirect_stdout(reader.stdin),
    ):
        Console().show(messages)
    assert not fetched
    lines = (tmp_path / "out").read_bytes().splitlines()
    assert sorted(lines) == sorted(
        f"<{number}é>".encode() * 5000 for number in range(400)
    )


def test_messages_reach_streams_that_tasks_cannot_write_to(spark, tmp_path):
    messages = make_dataframe(spark, [("a",)], "value STRING")
    sender, receiver = socket.socketpair()
    with sender, receiver:
        for stream in (
            sender.makefile("w"),
            open(sender.fileno(), "w", closefd=False),
            gzip.open(tmp_path / "out", "wt"),
        ):
            with stream, redirect_stdout(stream):
                Console().show(messages)
        sender.shutdown(socket.SHUT_WR)
        assert receiver.recv(100) == b"a\na\n"
    assert gzip.decompress((tmp_path / "out").read_bytes()) == b"a\n"


def test_messages_use_output_stream_encoding(spark, tmp_path):
    with (tmp_path / "out").open("w", encoding="latin-1") as out, redirect_stdout(out):
        Console().show(make_dataframe(spark, [("Orléans",)], "value STRING"))
    assert (tmp_path / "out").read_text(encoding="latin-1") == "Orléans\n"


def test_tasks_fail_fast_when_named_pipe_has_no_reader(spark, tmp_path, monkeypatch):
    pipe = tmp_path / "pipe"
    dataframe_cls = type(spark.range(0))
    os.mkfifo(pipe)
    reader_fd = os.open(pipe, os.O_RDONLY | os.O_NONBLOCK)
    map_in_arrow = dataframe_cls.mapInArrow

    def close_reader_then_map(*args):
        os.close(reader_fd)
        return map_in_arrow(*args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", close_reader_then_map)
    watchdog = Timer(30, spark.sparkContext.cancelAllJobs)
    watchdog.start()
    try:
        with (
            pipe.open("w") as out,
            redirect_stdout(out),
            pytest.raises(PythonException, match="No such device"),
        ):
            Console().show(spark.range(1).selectExpr("'a' AS value"))
    finally:
        watchdog.cancel()


@pytest.mark.parametrize("name", NOTEBOOK_PLANS)
def test_notebook_receives_all_messages_without_fetching_partitions(
    spark, odd, fetched, monkeypatch, name
):
    original_show, expected = Console.show, []

    def spy_show(console, messages):
        expected.extend(f"{row.value}\n" for row in messages.collect())
        original_show(console, messages)

    monkeypatch.setattr(Console, "show", spy_show)
    with redirect_stdout(io.StringIO()) as out:
        PLANS[name](spark, odd.folder)
    assert "value" not in fetched
    assert (
        sorted(out.getvalue().split("\n"))
        == sorted("".join(expected).split("\n"))
        != [""]
    )


def test_notebook_receives_partition_larger_than_max_result_size():
    command = [sys.executable, "-c", LARGE_PARTITION_SCRIPT]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout == "50000\n", result.stderr


def test_concurrent_notebook_jobs_do_not_interleave_multiline_messages(spark):
    value_expr = (
        "concat(repeat(concat(id, chr(233), chr(13), chr(10)), 5000), ';') AS value"
    )
    batches = [
        spark.range(start, start + 200, 1, 4).selectExpr(value_expr)
        for start in (0, 200)
    ]
    with redirect_stdout(io.StringIO()) as out, ThreadPoolExecutor(2) as pool:
        list(pool.map(Console().show, batches))
    assert sorted(out.getvalue().split(";\n")) == sorted(
        ["", *(f"{number}é\r\n" * 5000 for number in range(400))]
    )


def test_output_and_task_errors_propagate(spark, tmp_path):
    df = spark.range(0, 400, 1, 8)
    with (tmp_path / "out").open("w", encoding="ascii") as out, redirect_stdout(out):
        with pytest.raises(UnicodeEncodeError):
            Console().show(df.selectExpr("repeat(chr(233), 5000) AS value"))
        with pytest.raises(Exception, match="no such reading"):
            Console().show(
                df.selectExpr(
                    "if(id = 399, raise_error('no such reading'), 'a') AS value"
                )
            )


@pytest.mark.parametrize("output", ["notebook", "file"])
def test_zombie_task_does_not_write_to_reused_file_descriptor(
    spark, tmp_path, monkeypatch, output
):
    tasks, dataframe_cls = [], type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        tasks.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    with (
        (tmp_path / "out").open("w") if output == "file" else io.StringIO() as out,
        redirect_stdout(out),
    ):
        Console().show(make_dataframe(spark, [("a",)], "value STRING"))
    unrelated_paths = [tmp_path / f"other-{number}" for number in range(32)]
    with ExitStack() as stack:
        # New files get the lowest free descriptors, so one of them reuses the descriptor passed to the tasks.
        for path in unrelated_paths:
            stack.enter_context(path.open("w"))
        with pytest.raises(BrokenPipeError):
            list(tasks[0]([pa.record_batch({"value": [b"late"]})]))
    assert not any(path.read_bytes() for path in unrelated_paths)
