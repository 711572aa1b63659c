"""Run an external program once per row, on the executors.

The program is shipped to every executor once with ``addFile``.  For each
row it is called with a fresh result-file path first and the row's value as
the next argument -- an argument list, never a shell string.  A call fails
when the value is null, the arguments exceed the limit, the program times
out (it is killed), exits non-zero or leaves no result file; failures are
returned as rows with the cause, the exit code and what the program printed,
so one bad row does not fail the job.  Calls within a task run on a small
thread pool, since they wait on child processes.  All tasks of a worker share
``concurrency`` places for a program, held as file locks that end with their
process, so a worker never runs more of them at a time.
"""

from __future__ import annotations

import fcntl
import os
import re
import shutil
import signal
import stat
import subprocess
import tempfile
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# Largest total length, in characters, of the arguments after the program.
MAX_ARGUMENT_CHARS = 131_072
DEFAULT_TIMEOUT_SECONDS = 3600
LINE_BREAK = re.compile(r"\r\n|\r|\n")

PROGRAMS_DIR = os.path.join(os.path.dirname(__file__), "programs")
# A program that writes its second argument to the file named by its first.
WRITE_ARGUMENT = os.path.join(PROGRAMS_DIR, "write_argument.sh")
# The same, but these refuse empty arguments and arguments with non-ASCII characters.
WRITE_NON_EMPTY = os.path.join(PROGRAMS_DIR, "write_non_empty.sh")
WRITE_ASCII = os.path.join(PROGRAMS_DIR, "write_ascii.sh")

# Pause between two looks for a free place on the worker.
PLACE_WAIT_SECONDS = 0.02

FAILURE_SCHEMA = (
    "argument string, cause string, exit_code int, error_line string, output_line string, "
    "error_log string, output_log string"
)


@dataclass(frozen=True)
class Failure:
    """Why a call failed: ``not_started``, ``timeout``, ``exit`` or ``no_result``."""

    cause: str
    exit_code: int | None = None
    error_line: str | None = None
    output_line: str | None = None
    # All that the program printed; does not count when failures are compared.
    error_log: str | None = field(default=None, compare=False)
    output_log: str | None = field(default=None, compare=False)


@dataclass(frozen=True)
class Call:
    """Settings of one external program as seen by the executors."""

    program: str
    extra_args: tuple[str, ...] = ()
    timeout: float = DEFAULT_TIMEOUT_SECONDS
    concurrency: int = 1


def ship(spark, program: str) -> str:
    """Distribute ``program`` to every executor; returns the name to look up."""
    spark.sparkContext.addFile(program)
    return os.path.basename(program)


def _local_program(name: str) -> str:
    path = SparkFiles.get(name)
    mode = os.stat(path).st_mode
    if not mode & stat.S_IXUSR:
        os.chmod(path, mode | stat.S_IXUSR | stat.S_IXGRP | stat.S_IXOTH)
    return path


def _printed(errors: bytes | None, output: bytes | None) -> list[str | None]:
    """First line of each output, then both in full; null where nothing was printed."""
    logs = [data.decode("utf-8", errors="replace") if data else None for data in (errors, output)]
    return [*(log and LINE_BREAK.split(log, maxsplit=1)[0] for log in logs), *logs]


@contextmanager
def worker_place(folder: str, program: str, concurrency: int) -> Iterator[None]:
    """Hold one of the places that all tasks sharing ``folder`` have for ``program``."""
    places = [open(os.path.join(folder, f".{program}.place-{n}"), "a") for n in range(max(1, concurrency))]
    try:
        while not any(_lock(place) for place in places):
            time.sleep(PLACE_WAIT_SECONDS)
        yield
    finally:
        for place in places:
            place.close()


def _lock(file) -> bool:
    try:
        fcntl.flock(file, fcntl.LOCK_EX | fcntl.LOCK_NB)
        return True
    except BlockingIOError:
        return False


def _run_in_group(command: list[str], timeout: float, workdir: str) -> subprocess.CompletedProcess:
    """Run a program; on a timeout, end it together with every process it started."""
    process = subprocess.Popen(
        command,
        stdin=subprocess.DEVNULL,
        stdout=subprocess.PIPE,
        stderr=subprocess.PIPE,
        cwd=workdir,
        start_new_session=True,
    )
    try:
        out, log = process.communicate(timeout=timeout)
    except subprocess.TimeoutExpired as expired:
        os.killpg(process.pid, signal.SIGKILL)
        out, log = process.communicate()
        raise subprocess.TimeoutExpired(command, timeout, out, log) from expired
    return subprocess.CompletedProcess(command, process.returncode, out, log)


def run_once(program_path: str, call: Call, value: str | None) -> tuple[bytes | None, Failure | None]:
    """Call the program for one value; returns (result bytes, None) or (None, failure)."""
    if value is None:
        return None, Failure("not_started")
    workdir = tempfile.mkdtemp(prefix="call-", dir=os.getcwd())
    try:
        result_path = os.path.join(workdir, "result")
        args = [result_path, *call.extra_args, value]
        if sum(len(a) for a in args) > MAX_ARGUMENT_CHARS:
            return None, Failure("not_started")
        try:
            done = _run_in_group([program_path, *args], call.timeout, workdir)
        except subprocess.TimeoutExpired as err:
            return None, Failure("timeout", None, *_printed(err.stderr, err.output))
        except (OSError, ValueError):
            return None, Failure("not_started")
        printed = _printed(done.stderr, done.stdout)
        if done.returncode != 0:
            return None, Failure("exit", done.returncode, *printed)
        if not os.path.exists(result_path):
            return None, Failure("no_result", done.returncode, *printed)
        with open(result_path, "rb") as handle:
            return handle.read(), None
    finally:
        shutil.rmtree(workdir, ignore_errors=True)


def _result_lines(data: bytes) -> list[str]:
    lines = LINE_BREAK.split(data.decode("utf-8", errors="replace"))
    return lines[:-1] if lines[-1] == "" else lines


def _run_all(rows: DataFrame, call: Call, result: str, split: Callable[[bytes], list]) -> DataFrame:
    """One row per part of each successful call's result, one row per failed call."""
    schema = f"key string, {result}, {FAILURE_SCHEMA}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        program_path = _local_program(call.program)
        # Files that come with the application lie in one folder for each worker.
        shared = os.path.dirname(program_path)

        def call_program(value: str | None) -> tuple[bytes | None, Failure | None]:
            with worker_place(shared, call.program, call.concurrency):
                return run_once(program_path, call, value)

        with ThreadPoolExecutor(max_workers=max(1, call.concurrency)) as pool:
            for batch in batches:
                keys, values = batch.column("key").to_pylist(), batch.column("value").to_pylist()
                found = []
                for key, value, (data, failure) in zip(
                    keys, values, pool.map(call_program, values)
                ):
                    if failure:
                        found.append((key, None, value, *astuple(failure)))
                    else:
                        found += [(key, part, *[None] * 7) for part in split(data)]
                columns = list(zip(*found)) or [()] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    part = pa.binary() if result.endswith("binary") else pa.string()
    types = [pa.string(), part, pa.string(), pa.string(), pa.int32(), *[pa.string()] * 4]
    names = ["key", result.split()[0], *(column.split()[0] for column in FAILURE_SCHEMA.split(", "))]
    return rows.select("key", "value").mapInArrow(run, schema)


def command_lines(rows: DataFrame, call: Call) -> DataFrame:
    """Per row of (key, value): one row per result-file line, or one row that tells the failure."""
    return _run_all(rows, call, "line string", _result_lines)


def command_bytes(rows: DataFrame, call: Call) -> DataFrame:
    """Per row of (key, value): the whole result file as bytes, or one row that tells the failure."""
    return _run_all(rows, call, "result binary", lambda data: [data])
