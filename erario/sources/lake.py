"""Versioned Parquet tables with atomic writes.

Every write goes to a new numbered folder and is committed once Spark creates its ``_SUCCESS`` marker.
A table consists of its latest full write plus subsequent appends. Nothing is overwritten or deleted,
so readers keep a consistent snapshot during writes. Concurrent writers to a table are not supported.

A partitioned table also supports partial rewrites: the new partitions replace those with the same
name, along with all previous appends.
"""

import re
from collections.abc import Callable, Sequence
from copy import copy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario.sources import files

# Parquet v2 delta encodings compress sorted keys and URLs with a common prefix well.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_WRITE_FOLDER_PATTERN = re.compile(r"(\d{8})-(full|add|part|retired)-([\w.-]+)")
_DEFAULT_LABEL = "write"


class TableWrite(NamedTuple):
    """A single write to a table. Its ``label`` is an idempotency key that lets a restarted job skip it."""

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.label}"


class Table:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schemas: dict[TableWrite, StructType] = {}
        self._options: dict[str, str] = {}

    def compressed(self) -> "Table":
        """Return a copy that uses :data:`PARQUET_OPTIONS`, for large one-off writes.

        Keyed tables do not use this, because they size their buckets by bytes on disk.
        """
        table = copy(self)
        table._options = PARQUET_OPTIONS
        return table

    def writes(self) -> list[TableWrite]:
        """Return the committed writes that make up the current version, oldest first."""
        current = []
        for write in self._list(holding="_SUCCESS"):
            retained_by_kind = {
                "add": current,
                "part": [previous for previous in current if previous.kind != "add"],
            }
            current = (
                []
                if write.kind == "retired"
                else [*retained_by_kind.get(write.kind, ()), write]
            )
        return current

    def partitions(self) -> dict[str, str]:
        """Map each partition name (``column=value``) in the current version to its folder."""
        return {
            name: f"{self.path}/{write}/{name}"
            for write, name in self._partition_folders()
        }

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        partitioned = {write for write, _ in self._partition_folders()}
        unpartitioned = [
            f"{self.path}/{write.folder}"
            for write in self.writes()
            if write.folder not in partitioned
        ]
        return [*self.partitions().values(), *unpartitioned]

    def exists(self) -> bool:
        return bool(self.writes())

    def has(self, label: str) -> bool:
        """Return whether the current version includes a write with this label."""
        return any(write.label == label for write in self.writes())

    def read(self, writes: Sequence[TableWrite] | None = None) -> DataFrame:
        """Read the current version, or only the given ``writes``."""
        writes = writes or self.writes()
        if not writes:
            raise FileNotFoundError(f"no finished write in {self.path}")
        schema = self._schemas.get(writes[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            *(files.escape_glob(f"{self.path}/{write.folder}") for write in writes)
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        return self._write(rows, "full", label)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        return self._write(rows, "add", label)

    def replace_partitions(
        self, rows: DataFrame, column: str, label: str, is_full_rewrite: bool
    ) -> None:
        """Write ``rows`` partitioned by ``column``, replacing the whole table or the matching partitions and all appends."""
        self._write(rows, "full" if is_full_rewrite else "part", label, column)

    def retire(self, label: str | None = None) -> None:
        """Soft-delete the current version, if any, so that the table behaves as if it had never been written."""
        if self.exists():
            self._write(self.read().limit(0), "retired", label)

    def superseded(self) -> list[str]:
        """Return the folders of old versions and aborted writes, which a retention job may delete."""
        current = self.writes()
        committed = self._list(holding="_SUCCESS")
        stale = [
            write.folder
            for write in self._list()
            if committed and write < committed[-1] and write not in current
        ]
        folders = {
            f"{self.path}/{folder}"
            for folder in (*stale, *map("/".join, self._partition_folders()))
        }
        return sorted(folders - set(self.partitions().values()))

    def _partition_folders(self) -> list[tuple[str, ...]]:
        current = {write.folder for write in self.writes()}
        return [
            components
            for components in files.matches(self.spark, self.path, "*/*=*")
            if components[0] in current
        ]

    def _write(
        self, rows: DataFrame, kind: str, label: str | None, *partition_by: str
    ) -> DataFrame:
        write = TableWrite(
            max((write.number for write in self._list()), default=0) + 1,
            kind,
            label or _DEFAULT_LABEL,
        )
        if not _WRITE_FOLDER_PATTERN.fullmatch(write.folder):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**self._options).partitionBy(*partition_by).parquet(
            f"{self.path}/{write.folder}"
        )
        self._schemas[write] = rows.schema
        return self.read([write])

    def _list(self, holding: str | None = None) -> list[TableWrite]:
        matches = map(
            _WRITE_FOLDER_PATTERN.fullmatch,
            files.list_subfolders(self.spark, self.path, holding),
        )
        return [
            TableWrite(int(match[1]), match[2], match[3]) for match in matches if match
        ]


class Lake:
    """A data lake with its layers stored under ``root``.

    A job restarted with the same ``run_id`` skips the tables it has already committed. With a new
    ``run_id``, or none, every table is rebuilt.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root
        self.run_id = run_id
        self.bronze = f"{root}/bronze"
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return the table for a ``name`` of the form ``layer/table``."""
        return self._tables.setdefault(name, Table(self.spark, f"{self.root}/{name}"))

    def tables(self, layer: str) -> dict[str, Table]:
        """Return all tables with a folder in ``layer``, keyed by name, including those with no current version."""
        return {
            name: self.table(f"{layer}/{name}")
            for name in files.list_subfolders(self.spark, f"{self.root}/{layer}")
        }

    def publish(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Replace a table with the result of ``build``, unless this run already wrote it, and return the stored rows."""
        table = self.table(name)
        run_writes = (
            [write for write in table.writes() if write.label == self.run_id]
            if self.run_id
            else []
        )
        return (
            table.read(run_writes)
            if run_writes
            else table.compressed().replace(build(), self.run_id)
        )
