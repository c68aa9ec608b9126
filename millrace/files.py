"""Directory operations and small metadata files on any file system that Spark supports.

Table data is never read or written here. Commits rely on atomic rename, like streaming checkpoints.
"""

import json
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for output committed by a rename or a version file.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def unique_token() -> str:
    """Generate a random token for names that must be unique across runs."""
    return uuid.uuid4().hex[:16]


class Folder:
    """A directory identified by a path or URI. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._locate("").getFileSystem(hadoop_conf)
        self._reserved: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._path_class(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._locate(name))

    def is_on_local_disk(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def local_path(self, name: str = "") -> str:
        """Return the absolute path of an entry on the local file system, without the URI scheme."""
        return self._fs.makeQualified(self._locate(name)).toUri().getPath()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """List a directory's immediate children, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        ]

    def size_bytes(self, name: str = "") -> int:
        """Return the size of a file, or the total size of all files under a directory."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def set_time(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time."""
        self._fs.setTimes(self._locate(name), mtime_ms, -1)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry atomically, without overwriting an existing one."""
        if self.exists(new_name):
            raise FileExistsError(f"{self / new_name} already exists")
        if not self._fs.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not move {self / name} to {self / new_name}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name. Only reserved names can be passed to ``discard``."""
        name = prefix + unique_token()
        self._reserved.add(name)
        return name

    def reserved(self) -> set[str]:
        """Return the names this instance has reserved and not yet discarded."""
        return set(self._reserved)

    def discard(self, name: str, crowded_depth: int = 0) -> None:
        """Delete an entry whose name was reserved by this instance.

        Args:
            crowded_depth: Depth of the subdirectories that contain many files, or 0 if none do.
                Local file systems delete files serially, so Spark tasks delete these in parallel.
        """
        if name not in self._reserved:
            raise PermissionError(f"{self / name} was not made by this run")
        if crowded_depth and self.is_on_local_disk():
            subdirs = list(Path(self.local_path(name)).glob("*/" * crowded_depth))
            self._spark.sparkContext.parallelize(subdirs).foreach(shutil.rmtree)
        self._fs.delete(self._locate(name), True)
        self._reserved.remove(name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging name that readers ignore. The entry is deleted on exit unless renamed."""
        name = self.reserve("_draft-")
        try:
            yield name
        finally:
            self.discard(name)

    def read_json(self, name: str) -> Any:
        input_stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(input_stream.readAllBytes()))
        finally:
            input_stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically."""
        with self.draft() as staging_name:
            output_stream = self._fs.create(self._locate(staging_name), False)
            try:
                output_stream.write(json.dumps(content, indent=1).encode())
            finally:
                output_stream.close()
            self.rename(staging_name, name)


class Journal:
    """A small JSON value persisted across restarts as version files numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._entry = None
        self.number = 0

    def latest(self) -> Any:
        """Return the latest entry or None, using galloping search to avoid a directory listing."""
        version, step = self.number, 1
        while step:
            if self._folder.exists(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self.number:
            self._entry, self.number = (
                self._folder.read_json(self._name(version)),
                version,
            )
        return self._entry

    def add(self, entry: Any) -> None:
        """Write the version after the last one seen. Fails if another writer already wrote it."""
        self._folder.write_json(self._name(self.number + 1), entry)
        self._entry, self.number = entry, self.number + 1

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
