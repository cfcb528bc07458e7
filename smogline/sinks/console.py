"""Console sink for messages and query results."""

import codecs
import io
import os
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from smogline.session import is_local

_LINES_PER_WRITE = 4096
_LENGTH_BYTES = 8


def _print_on_driver(messages: DataFrame) -> None:
    for batch in batched(
        messages.select("value").toLocalIterator(prefetchPartitions=True),
        _LINES_PER_WRITE,
    ):
        print("\n".join(value for (value,) in batch), flush=True)


def _descriptor_path(fd: int) -> str:
    return f"/proc/{os.getpid()}/fd/{fd}"


def _get_shared_stdout_path() -> str | None:
    """Return a path that other local processes can use to append UTF-8 to this process's stdout, or None if unavailable."""
    buffer = getattr(sys.stdout, "buffer", None)
    if sys.platform != "linux" or not isinstance(
        getattr(buffer, "raw", buffer), io.FileIO
    ):
        return None
    if codecs.lookup(sys.stdout.encoding).name != "utf-8":
        return None
    import fcntl

    path = _descriptor_path(sys.stdout.fileno())
    sys.stdout.flush()
    try:
        os.close(os.open(path, os.O_WRONLY | os.O_NONBLOCK | os.O_NOCTTY))
        # If stdout is a file, O_APPEND stops this process from overwriting output appended by other processes.
        fcntl.fcntl(
            sys.stdout,
            fcntl.F_SETFL,
            fcntl.fcntl(sys.stdout, fcntl.F_GETFL) | os.O_APPEND,
        )
    except OSError:
        return None
    return path


def _print_on_executors(
    messages: DataFrame, path: str | None = None, with_lengths: bool = False
) -> None:
    expected_stat = os.stat(path) if path else None

    def open_without_blocking(file_path: str, flags: int) -> int:
        # Without O_NONBLOCK, opening a named pipe whose reader has closed would block until another reader connects.
        fd = os.open(file_path, flags | os.O_NONBLOCK | os.O_NOCTTY)
        # A task from a stopped job may get here after the driver has reused the descriptor for another file.
        if not os.path.samestat(os.fstat(fd), expected_stat):
            os.close(fd)
            raise BrokenPipeError(
                "the caller has closed the output that these messages were for"
            )
        os.set_blocking(fd, True)
        return fd

    def print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import fcntl

        with (
            open(path, "ab", opener=open_without_blocking)
            if path
            else nullcontext(sys.stdout.buffer)
        ) as console:
            for batch in batches:
                lines = b"".join(value + b"\n" for value in batch["value"].to_pylist())
                # An executor's tasks share one pipe, so lock it to prevent large writes from interleaving.
                fcntl.lockf(console, fcntl.LOCK_EX)
                try:
                    if with_lengths:
                        console.write(len(lines).to_bytes(_LENGTH_BYTES))
                    console.write(lines)
                    console.flush()
                finally:
                    fcntl.lockf(console, fcntl.LOCK_UN)
        yield from ()

    values = messages.selectExpr("CAST(value AS BINARY) AS value")
    values.mapInArrow(print_batches, values.schema).write.save(
        format="noop", mode="append"
    )


def _print_through_pipe(messages: DataFrame) -> None:
    """Pipe local task output to the driver's stdout. Backpressure limits the driver to one block in memory at a time."""
    read_fd, write_fd = os.pipe()

    def copy_blocks() -> None:
        with open(read_fd, "rb") as pipe:
            # Blocks end on message boundaries, so output from concurrent jobs never interleaves within a message.
            while length_prefix := pipe.read(_LENGTH_BYTES):
                print(
                    pipe.read(int.from_bytes(length_prefix)).decode(errors="replace"),
                    end="",
                    flush=True,
                )

    with ThreadPoolExecutor(1) as pool:
        copy_future = pool.submit(copy_blocks)
        try:
            _print_on_executors(messages, _descriptor_path(write_fd), with_lengths=True)
        finally:
            os.close(write_fd)
            # If writing to stdout failed, raise that root cause instead of the tasks' resulting broken pipe error.
            copy_future.result()


@dataclass(frozen=True)
class Console:
    """Prints messages and rows to the console, unless `quiet` is set.

    On a cluster, each executor prints its own messages, which Spark captures in that executor's stderr log, so no
    machine has to collect a whole topic. In local mode, tasks write directly to the driver's terminal, pipe or file.
    If they cannot open the driver's stdout (such as a socket or notebook output), or it is not UTF-8, the driver relays
    their messages through a pipe block by block. With `gather`, or in local mode outside Linux, the driver instead
    fetches and prints the messages one partition at a time.
    """

    quiet: bool = False
    gather: bool = False

    def show(self, messages: DataFrame) -> None:
        """Print the `value` of every message verbatim."""
        if self.quiet:
            return
        if self.gather:
            _print_on_driver(messages)
        elif not is_local(messages.sparkSession):
            _print_on_executors(messages)
        elif path := _get_shared_stdout_path():
            _print_on_executors(messages, path)
        elif sys.platform == "linux":
            _print_through_pipe(messages)
        else:
            _print_on_driver(messages)

    def show_rows(self, df: DataFrame) -> None:
        """Print each row as one line of JSON on the driver."""
        if not self.quiet:
            _print_on_driver(
                df.selectExpr(
                    "to_json(struct(*), map('ignoreNullFields', 'false')) AS value"
                )
            )
