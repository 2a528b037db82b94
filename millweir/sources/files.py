"""Metadata and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no public wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid as a folder name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def get_modified_millis(spark: SparkSession, path: str) -> int:
    """Return the modification time of ``path`` in epoch milliseconds."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if len(children) == 0:
        return []
    # Fetch the listing as a single string, "{parent/a,parent/b}", to avoid several Py4J calls per entry.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)
    return sorted(f",{listing[1:-1]}".split(f",{children[0].getParent()}/")[1:])


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Publish a staged file or folder with a single rename. Raises ``FileExistsError`` instead of overwriting."""
    fs, hadoop_target = _locate(spark, target_path)
    if fs.exists(hadoop_target):
        raise FileExistsError(target_path)
    if not fs.rename(_locate(spark, staging_path)[1], hadoop_target):
        raise OSError(f"could not publish {target_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a new small file, so readers never see partial content."""
    staging_path = f"{path.rpartition('/')[0]}/{generate_unique_name('_staged')}"
    fs, hadoop_path = _locate(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a new small JSON file, so readers never see partial content."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_last_json(spark: SparkSession, folder: str) -> Any | None:
    """Read the JSON file whose name sorts last in a folder, or return ``None`` if there is none."""
    names = [name for name in list_folder(spark, folder) if name.endswith(".json")]
    return read_json(spark, f"{folder}/{names[-1]}") if names else None


class ManagedFolder:
    """A uniquely named folder owned by the current run. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = generate_unique_name(prefix)
        self.path = f"{parent}/{self.name}"

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder, or only ``child`` if given."""
        fs, hadoop_path = _locate(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
