"""Helpers for small metadata files on any file system that Spark supports."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Supports any path Spark accepts."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._child(""))

    def count(self, glob: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._fs.globStatus(self._child(glob)))

    def create(self) -> None:
        self._fs.mkdirs(self._child(""))

    def numbers(self, prefix: str, suffix: str) -> list[int]:
        """Return the numbers of all entries named ``<prefix><n><suffix>``, in ascending order."""
        statuses = self._fs.globStatus(self._child(f"{prefix}*{suffix}"))
        # Fetch the listing as a single string to avoid one JVM call per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        pattern = rf"/{re.escape(prefix)}(\d+){re.escape(suffix)}[,}}]"
        return sorted(int(number) for number in re.findall(pattern, listing))

    def last_number(self, suffix: str, first: int = 1) -> int:
        """Return the highest n among entries named ``<n><suffix>``, or ``first - 1`` if none exist.

        Assumes contiguous numbering from ``first``, so exponential search can replace a listing.
        """
        last, step = first - 1, 1
        while self.exists(f"{last + step}{suffix}"):
            last, step = last + step, 2 * step
        while step := step // 2:
            last += step * self.exists(f"{last + step}{suffix}")
        return last

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename a file or subdirectory, failing if the target exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another run")

    def read_json(self, name: str) -> Any:
        """Read and deserialize a file written by ``write_json``."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)


class ScratchFolder(Folder):
    """A uniquely named temporary directory. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/waybill-{label}-{uuid.uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._child(""))

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._child(""))
        self._fs.delete(self._child(""), True)
