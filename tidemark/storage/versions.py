"""Atomic publishing with optimistic concurrency control.

Data is written to a new subfolder, and a commit marker then makes that version visible. Each
version number has one marker, which identifies the folder and can only be created once. If two jobs
start from the same state, only one can commit. Committed data is never renamed, overwritten or
deleted, so a job may read the table it replaces, and an interrupted job's output is never read.
"""

import uuid
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.errors import ConcurrentRunError, EmptyTableError, MissingTableError
from tidemark.session import configure_session, new_scratch_path
from tidemark.storage.formats import FileFormat, create_reader

COMMIT_MARKERS_FOLDER = "_commits"


def resolve_table_folder(spark: SparkSession, work_dir: str | None, name: str) -> str:
    """Return the folder for a job's table: under `work_dir` if set, otherwise a scratch path."""
    return (
        f"{str(work_dir).rstrip('/')}/{name}"
        if work_dir
        else new_scratch_path(spark, name)
    )


@dataclass(frozen=True, order=True)
class Version:
    """A publish attempt. `number` orders versions, and `token` uniquely identifies the attempt."""

    number: int
    token: str

    def __str__(self) -> str:
        return f"{self.number:08d}-{self.token}"


class Versions:
    """Manages the versions in a folder, each stored in a `version=<name>` subfolder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.folder).getFileSystem(hadoop_conf)
        self._tokens: dict[int, str] = {}

    @property
    def address(self) -> str:
        """The folder's fully qualified path, which resolves to the same location in every task."""
        return self._files.makeQualified(self._hadoop_path(self.folder)).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a mounted file system, which tasks can access without Hadoop."""
        return self.address.startswith("file:")

    def committed(self, having: str | None = None) -> list[Version]:
        """List committed versions, oldest first, optionally only those with subfolder `having`."""
        versions = [Version(*marker) for marker in sorted(self._read_markers().items())]
        return [
            v
            for v in versions
            if not having or self._exists(f"{self.path(v)}/{having}")
        ]

    def folder_exists(self) -> bool:
        """Return whether the folder exists, with or without committed versions."""
        return self._exists(self.folder)

    def create_folder(self) -> None:
        """Ensure the folder exists, even if nothing is written to it."""
        self._files.mkdirs(self._hadoop_path(self.folder))

    def begin(self, number: int | None = None, label: str = "") -> Version:
        """Return a new version, by default the next in sequence, with `label` as its token suffix."""
        if number is None:
            number = max(self._read_markers(), default=0) + 1
        return Version(number, uuid.uuid4().hex[:12] + label)

    def commit(self, version: Version) -> None:
        """Commit a fully written version, making it visible to readers."""
        is_newer = version.number > max(self._read_markers(), default=-1)
        if not is_newer or not self._create_marker(version):
            raise ConcurrentRunError(
                f"Another job has published to {self.folder} meanwhile."
            )

    def path(self, version: Version | str) -> str:
        """Return the path of a version's subfolder."""
        return f"{self.folder}/version={version}"

    def size(self, version: Version) -> int:
        """Return the total size of a version's files in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path(version))
        ).getLength()

    def make_folder(self, version: Version, name: str) -> str:
        """Ensure a version has the named subfolder, even if it has no rows, and return its path."""
        path = f"{self.path(version)}/{name}"
        self._files.mkdirs(self._hadoop_path(path))
        return path

    def discard(self, version: Version, name: str) -> None:
        """Delete an intermediate subfolder that this job wrote to its own new version."""
        self._files.delete(self._hadoop_path(f"{self.path(version)}/{name}"), True)

    def _read_markers(self) -> dict[int, str]:
        """Map each committed version number to its token, reading only uncached markers."""
        markers = (
            self._files.globStatus(
                self._hadoop_path(f"{self.folder}/{COMMIT_MARKERS_FOLDER}/[0-9]*")
            )
            or []
        )
        if len(markers) != len(self._tokens):
            paths = {
                int(marker.getPath().getName()): marker.getPath() for marker in markers
            }
            self._tokens = {
                n: self._tokens.get(n) or self._read(path) for n, path in paths.items()
            }
        return self._tokens

    def _create_marker(self, version: Version) -> bool:
        """Create the commit marker via a temporary file, returning False if it already exists."""
        marker_path, temp_path = (
            self._files.makeQualified(
                self._hadoop_path(f"{self.folder}/{COMMIT_MARKERS_FOLDER}/{name}")
            )
            for name in (f"{version.number:08d}", f"draft-{version}")
        )
        if marker_path.toUri().getScheme() == "file":
            return _link_marker_if_absent(
                *(Path(path.toUri().getPath()) for path in (temp_path, marker_path)),
                version,
            )
        with closing(self._files.create(temp_path, False)) as file:
            file.write(version.token.encode())
        try:
            return self._files.rename(temp_path, marker_path)
        except Py4JJavaError:
            if self._files.exists(marker_path):
                return False
            raise

    def _read(self, path: object) -> str:
        with closing(self._files.open(path)) as file:
            return file.readAllBytes().decode()

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))


def _link_marker_if_absent(
    temp_path: Path, marker_path: Path, version: Version
) -> bool:
    """Create the commit marker as a hard link, returning False if it already exists.

    On a mounted file system, a rename would overwrite an existing marker, whereas linking fails.
    """
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_text(version.token)
    try:
        marker_path.hardlink_to(temp_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True


class VersionedTable:
    """A table in which each published version is a full snapshot that replaces the previous one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        file_format: FileFormat | None = None,
    ):
        self.versions = Versions(spark, folder)
        self.schema = schema
        self.file_format = file_format or FileFormat()

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions.committed())

    def publish(self, df: DataFrame, allow_empty: bool = False) -> None:
        """Atomically replace the table with `df`. On failure, raise and leave it unchanged."""
        version = self.versions.begin()
        self.file_format.write(df, self.versions.path(version))
        if not allow_empty and self._read(version).isEmpty():
            raise EmptyTableError(
                f"Refusing to publish an empty table to {self.versions.folder}."
            )
        self.versions.commit(version)

    def read(self) -> DataFrame:
        """Read the latest published version."""
        committed = self.versions.committed()
        if not committed:
            raise MissingTableError(
                f"No table has been published to {self.versions.folder}."
            )
        return self._read(committed[-1])

    def _read(self, version: Version) -> DataFrame:
        reader = create_reader(self.versions.spark, self.file_format.name, self.schema)
        return reader.load(self.versions.path(version))
