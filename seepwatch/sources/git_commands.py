"""Run git commands in Spark tasks and stream their output for `git_mirrors` to parse."""

import contextlib
import subprocess
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import IO

import pyarrow as pa

RECORDS_SCHEMA = "repo string, path string, chunk bigint, record_no bigint, line binary, content binary"

# Sentinel `record_no` that marks a command as failed, regardless of any output it produced.
FAILED_RECORD_NO = -1

Record = tuple[bytes, bytes | None]
Splitter = Callable[[IO[bytes]], Iterator[Record]]

_RECORD_TYPE = pa.struct(
    {
        "repo": pa.string(),
        "path": pa.string(),
        "chunk": pa.int64(),
        "record_no": pa.int64(),
        "line": pa.binary(),
        "content": pa.binary(),
    }
)
_BATCH_BYTES = 16 * 1024 * 1024
_RECORD_OVERHEAD = 256

# Ignore replacement objects, never fetch missing objects, and quote special characters in paths.
_GIT_OPTIONS = [
    "--no-replace-objects",
    "-c",
    "protocol.allow=never",
    "-c",
    "core.quotePath=true",
]


def split_lines(output: IO[bytes]) -> Iterator[Record]:
    """Split the output into one record per line."""
    return ((line.removesuffix(b"\n"), None) for line in output)


def split_objects(output: IO[bytes]) -> Iterator[Record]:
    """Parse `cat-file --batch` output: a header ending in a size is followed by that many bytes."""
    for line in output:
        size = line.rpartition(b" ")[2].strip()
        yield line.removesuffix(b"\n"), (
            output.read(int(size) + 1)[:-1] if size.isdigit() else None
        )


def run_requests(
    batches: Iterable[pa.RecordBatch], arguments: Sequence[str], split: Splitter
) -> Iterator[pa.RecordBatch]:
    """Run git once per (`repo`, `path`, `chunk`, `stdin`) row, yielding `RECORDS_SCHEMA` rows."""
    buffer, buffered_bytes = [], 0
    for request in (request for batch in batches for request in batch.to_pylist()):
        for record_no, (line, content) in _iter_command_records(
            request, arguments, split
        ):
            buffer.append(
                {**request, "record_no": record_no, "line": line, "content": content}
            )
            buffered_bytes += _RECORD_OVERHEAD + len(line) + len(content or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_TYPE))
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RECORD_TYPE))


def _iter_command_records(
    request: dict, arguments: Sequence[str], split: Splitter
) -> Iterator[tuple[int, Record]]:
    """Yield a command's numbered records. Raise if it is killed, so Spark retries the task."""
    command = ["git", f"--git-dir={request['path']}", *_GIT_OPTIONS, *arguments]
    with subprocess.Popen(
        command, stdin=subprocess.PIPE, stdout=subprocess.PIPE
    ) as process:
        # Write from a thread to avoid deadlock: git may fill stdout before reading all of stdin.
        stdin = request["stdin"].encode()
        writer = threading.Thread(
            target=_write_stdin, args=(process.stdin, stdin), daemon=True
        )
        writer.start()
        yield from enumerate(split(process.stdout))
        writer.join()
    if process.returncode < 0:
        raise subprocess.CalledProcessError(process.returncode, command)
    if process.returncode:
        yield FAILED_RECORD_NO, (f"git {arguments[0]} failed".encode(), None)


def _write_stdin(pipe: IO[bytes], data: bytes) -> None:
    with contextlib.suppress(BrokenPipeError), pipe:
        pipe.write(data)
