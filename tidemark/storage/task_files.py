"""Direct file I/O from Spark tasks, on any file system supported by `pyarrow.fs`."""

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlparse

from pyarrow import NativeFile, fs
from pyspark import TaskContext

_BYTES_PER_CHECKSUM = 512


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or unencoded URI to a file system and the path within it."""
    if not urlparse(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path, ":/@=").replace("s3a://", "s3://", 1))


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Open a file for writing from within a task.

    Data goes to a temporary file that is renamed on success, so a retried task leaves one complete
    file at `path`.
    """
    file_system, final_path = locate(path)
    folder, _, name = final_path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{name}.attempt-{TaskContext.get().taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, final_path)


def write_file(path: str, chunks: Iterable[bytes]) -> int:
    """Write `chunks` to `path` using `new_file` and return the number of chunks written."""
    count = 0
    with new_file(path) as file:
        for chunk in chunks:
            file.write(chunk)
            count += 1
    return count


def write_checksum(path: str) -> None:
    """Write the `.crc` sidecar that lets Spark detect later changes on a mounted file system."""
    file_system, location = locate(path)
    folder, _, name = path.rpartition("/")
    with (
        file_system.open_input_stream(
            location, compression=None, buffer_size=1 << 16
        ) as file,
        new_file(f"{folder}/.{name}.crc") as checksum_file,
    ):
        checksum_file.write(b"crc\0" + _BYTES_PER_CHECKSUM.to_bytes(4))
        while chunk := file.read(_BYTES_PER_CHECKSUM):
            checksum_file.write(zlib.crc32(chunk).to_bytes(4))
