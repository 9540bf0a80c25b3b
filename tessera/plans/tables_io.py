"""Writing job tables: plain folders, and lasting tables that are replaced as a whole.

A lasting table keeps each load in a folder of its own, `data-<id>`. Its versions are folders
`versions/1`, `versions/2`, ... that each hold an empty file named like the load they stand
for. Such a folder is filled under another name first and then renamed, which is one step for
the file system: a second writer that takes the same number finds it occupied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``; by default it replaces the table that
    was there, as a reload of that table should."""
    df.write.mode(mode).parquet(path)


def table_at(folder: str | None, name: str) -> str | None:
    """Path of table ``name`` inside ``folder``, or None without a folder."""
    return None if folder is None else f"{folder.rstrip('/')}/{name}"


class _Store:
    """The file system that holds a lasting table, by paths relative to the table."""

    def __init__(self, spark: SparkSession, location: str):
        self._path, self._location = spark._jvm.org.apache.hadoop.fs.Path, location
        self._files = self.path(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self._path(table_at(self._location, name))

    def names(self, folder: str) -> list[str]:
        """What a folder holds; nothing if there is no such folder."""
        path = self.path(folder)
        return [f.getPath().getName() for f in self._files.listStatus(path)] if self._files.exists(path) else []

    def versions(self) -> list[int]:
        return sorted(int(name) for name in self.names("versions") if name.isdigit())

    def load_of(self, version: int) -> str:
        """The folder of the rows of a version."""
        return next(name for name in self.names(f"versions/{version}") if name.startswith("data-"))

    def publish(self, version: int, folder: str) -> bool:
        """Make ``folder`` the rows of a new version; False if another load has that number."""
        staged = f"versions/staged-{uuid.uuid4().hex}"
        self._files.create(self.path(f"{staged}/{folder}")).close()
        # Onto a folder that exists, a rename moves the staged one inside it.
        self._files.rename(self.path(staged), self.path(f"versions/{version}"))
        return folder in self.names(f"versions/{version}")

    def delete(self, name: str) -> None:
        self._files.delete(self.path(name), True)


@dataclass
class StagedLoad:
    """Rows written for a lasting table that readers do not see yet."""

    rows: DataFrame
    location: str
    folder: str

    def publish(self) -> int:
        """Make the rows the newest version of the table, and return its number."""
        store = _Store(self.rows.sparkSession, self.location)
        while not store.publish(version := max(store.versions(), default=0) + 1, self.folder):
            pass
        return version


def stage_table(df: DataFrame, location: str) -> StagedLoad:
    """Write ``df`` once beside the versions of the lasting table at ``location``."""
    folder = f"data-{uuid.uuid4().hex}"
    path = table_at(location, folder)
    df.write.parquet(path)
    return StagedLoad(df.sparkSession.read.schema(df.schema).parquet(path), location, folder)


def table_version(spark: SparkSession, location: str, version: int) -> DataFrame:
    """The rows of one version of the lasting table at ``location``."""
    return spark.read.parquet(table_at(location, _Store(spark, location).load_of(version)))


def current_table(spark: SparkSession, location: str) -> DataFrame | None:
    """The newest version of the lasting table at ``location``, or None if there is none."""
    versions = _Store(spark, location).versions()
    return table_version(spark, location, versions[-1]) if versions else None


def replace_table(df: DataFrame, location: str, check=None) -> DataFrame:
    """Write ``df`` once, as a new version of the lasting table at ``location``; return it.

    Readers see the version before until this one is complete and ``check``, a function of
    the written rows, has not raised an error. So a failed load leaves the table as it was.
    Of two loads at once, the one that ends later becomes the newest version.
    """
    staged = stage_table(df, location)
    if check:
        check(staged.rows)
    staged.publish()
    return staged.rows


def replace_with_rejects(loaded: DataFrame, rejects: DataFrame, output_dir: str, name: str,
                         check=None) -> tuple[DataFrame, DataFrame]:
    """Replace the lasting tables ``name`` and ``<name>_quarantine`` of ``output_dir`` by the
    rows that a load accepts and rejects; return both.

    Both are written, and the accepted rows checked, before readers see either; the rejected
    ones come first, so that no load is ever visible without its rejects.
    """
    accepted = stage_table(loaded, table_at(output_dir, name))
    if check:
        check(accepted.rows)
    rejected = stage_table(rejects, table_at(output_dir, f"{name}_quarantine"))
    rejected.publish()
    accepted.publish()
    return accepted.rows, rejected.rows


def merge_table(spark: SparkSession, location: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Replace the lasting table at ``location`` by ``merge`` of its rows (None before the
    first load); return the result.

    If another load is published meanwhile, the rows are merged again with those of that
    load, so that neither is lost.
    """
    store = _Store(spark, location)
    while True:
        newest = max(store.versions(), default=0)
        staged = stage_table(merge(table_version(spark, location, newest) if newest else None), location)
        if store.publish(newest + 1, staged.folder):
            return staged.rows
