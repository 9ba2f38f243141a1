"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path``, which must not exist yet, and return its fully qualified URI."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, which must not exist yet."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def matches(spark: SparkSession, path: str, pattern: str) -> list[tuple[str, ...]]:
    """Return the sorted matches of the glob ``pattern`` under ``path``, as tuples of relative path components."""
    file_system, hadoop_path = _locate(spark, f"{escape_glob(path)}/{pattern}")
    matched_paths = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return sorted(
        tuple(match.split("/")[-1 - pattern.count("/") :]) for match in matched_paths
    )


def list_subfolders(
    spark: SparkSession, path: str, marker_file: str | None = None
) -> list[str]:
    """Return the sorted subfolder names of ``path``, optionally only those containing ``marker_file``."""
    return [
        components[0]
        for components in matches(
            spark, path, f"*/{marker_file}" if marker_file else "*"
        )
    ]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move the folder ``source`` to ``target``, which must not exist yet."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted on application exit or by calling :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/erario-{uuid4().hex}"
        self._file_system, self._location = _locate(
            spark, create_folder(spark, self.path)
        )
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
