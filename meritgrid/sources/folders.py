"""File system operations that jobs need in addition to Spark's readers and writers."""

import json
import uuid
from typing import Any, Self

from pyspark.sql import SparkSession

# Looking up a class by its fully qualified name takes one JVM call instead of one per package.
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Folder:
    """A directory on any file system accessible to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, _HADOOP_PATH_CLASS)(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the child entry with the given name, which need not exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any session."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self.child(pattern)._location) or []
        ]

    def create(self) -> Self:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the names of the immediate children, or an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def modified_ms(self) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._files.getFileStatus(self._location).getModificationTime()

    def holds_only(self, *prefixes: str) -> bool:
        """Return whether the name of every non-hidden entry starts with one of the prefixes."""
        return all(name.startswith((*prefixes, "_", ".")) for name in self.names())

    def size_bytes(self) -> int:
        """Return the total size of the files under this path, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def read_note(self, name: str) -> Any:
        """Read a value saved by ``write_note``. Return None if the file is missing or a failed write left it empty."""
        metadata_file = self.child(f".{name}.json")
        if metadata_file.size_bytes() == 0:
            return None
        stream = self._files.open(metadata_file._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Write a small JSON value to a hidden metadata file that Parquet readers ignore."""
        stream = self._files.create(self.child(f".{name}.json")._location, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the directory so that all its files appear at ``target`` at once. The target must not exist."""
        renamed = not target.exists() and self._files.rename(
            self._location, target._location
        )
        # If the target was created concurrently, the rename nests this directory inside it instead of failing.
        if not renamed or target.child(self._location.getName()).exists():
            raise FileExistsError(f"{target.path} was written by another run")
        self.path, self._location = target.path, target._location


class ManagedFolder(Folder):
    """A uniquely named directory created by this run. These are the only directories the library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.create()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
