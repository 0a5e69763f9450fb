"""Versioned Parquet storage that publishes writes through manifest files.

Spark's ``overwrite`` mode truncates a table before computing the new rows, so a failed job would
leave readers with no data. Instead, every write goes to a new folder and is then committed by a
numbered manifest in ``_versions`` that lists the table's folders::

    transaction_final/
        _versions/0000000001.json
        write=1/date_=2024-03-01/part-....parquet

Files are never modified in place, and a writer can only delete its own writes. Each table supports
one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vouchermart.storage.files import Folder, NewFolder

# The folder name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. The defaults describe a table that doesn't exist yet."""

    last_write: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    last_batch: int = -1
    partition_width: int | None = None
    buckets: int | None = None


class VersionedStore:
    """Numbered writes under one path, with manifests that track which are current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._root = Folder(spark, path)
        self._versions = Folder(spark, f"{path}/_versions")
        self._seen = max(
            (int(name.split(".")[0]) for name in self._versions.names()), default=0
        )
        self._scanned: tuple[Manifest, DataFrame] | None = None
        self._own_writes: dict[str, NewFolder] = {}

    @property
    def version(self) -> int:
        """The latest published version number, or 0 if the table doesn't exist yet."""
        while self._versions.has(_manifest_file_name(self._seen + 1)):
            self._seen += 1
        return self._seen

    @property
    def contents(self) -> Manifest:
        """The manifest of the current version."""
        if not self.exists():
            return Manifest()
        return Manifest(
            **json.loads(self._versions.read(_manifest_file_name(self._seen)))
        )

    def exists(self) -> bool:
        """Return whether any write has been published."""
        return self.version > 0

    def unused_folders(self) -> list[str]:
        """List superseded or failed writes and partitions, safe to expire once readers finish.

        Writes newer than the last published one may still be in progress and are excluded.
        """
        return [f"{self.path}/{folder}" for folder in self._unused(self._root.names())]

    def free_replaced(self) -> None:
        """Delete the ``unused_folders`` that were written by this instance.

        This invalidates DataFrames that read earlier versions. The current version is never
        touched, so the cleanup is safe to interrupt and retry.
        """
        for folder in self._unused(self._own_writes):
            write_folder, _, partition = folder.partition("/")
            self._own_writes[write_folder].remove(partition)
            if not partition:
                del self._own_writes[write_folder]

    def stored_rows(self) -> DataFrame:
        """Return a zero-column row for each row in the table's data files, even unused ones."""
        reader = self.spark.read.schema(StructType()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def _unused(self, write_folders: Iterable[str]) -> list[str]:
        manifest = self.contents
        eligible_writes = {
            f"write={write_id}" for write_id in range(manifest.last_write + 1)
        }
        active_folders = set(manifest.folders)
        partly_used = {
            folder.partition("/")[0] for folder in active_folders
        } - active_folders
        unused = []
        for write_folder in filter(eligible_writes.__contains__, write_folders):
            folders = (
                self._partitions_of(write_folder)
                if write_folder in partly_used
                else [write_folder]
            )
            unused += [folder for folder in folders if folder not in active_folders]
        return unused

    @contextmanager
    def _new_write(self) -> Iterator[int]:
        """Yield an unused write id and take ownership of its folder if the block succeeds."""
        write_id = self.contents.last_write + 1
        while self._root.has(f"write={write_id}"):
            write_id += 1
        folder = NewFolder(self.spark, f"{self.path}/write={write_id}")
        yield write_id
        self._own_writes[f"write={write_id}"] = folder

    def _partitions_of(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in Folder(self.spark, f"{self.path}/{write_folder}").names()
        ]

    def _publish(self, manifest: Manifest) -> None:
        self._versions.create(
            _manifest_file_name(self.version + 1), json.dumps(asdict(manifest))
        )

    def _scan(self) -> DataFrame:
        """Read the current folders, with each row's write id in the ``write`` column.

        The DataFrame is reused so that each version's files are listed only once.
        """
        manifest = self.contents
        if self._scanned is None or self._scanned[0] != manifest:
            self._scanned = manifest, self._read(manifest, manifest.folders)
        return self._scanned[1]

    def _read(self, manifest: Manifest, folders: Iterable[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(manifest.schema).add("write", "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
