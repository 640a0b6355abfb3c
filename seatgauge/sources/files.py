"""File utilities for any file system Spark can read, built on the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

CATALOG_PREFIX = "table:"


def parse_catalog_table_name(table_ref: str) -> str | None:
    """Return the catalog table name from a reference such as 'table:sales.fares', or None for a path."""
    return (
        table_ref.removeprefix(CATALOG_PREFIX)
        if table_ref.startswith(CATALOG_PREFIX)
        else None
    )


@dataclass(frozen=True)
class Location:
    """A local or remote file or directory. Use ``location / name`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def publish_as(self, target: Location) -> None:
        """Atomically rename this staged file or directory to ``target``, which must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise FileExistsError(
                f"cannot publish {target.path}: another writer got there first"
            )

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        staging_file = (
            Location(self.spark, self.path.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        fs, path = staging_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        staging_file.publish_as(self)
