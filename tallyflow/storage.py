"""Utilities for small files and checkpoint directories on storage shared by all executors."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyflow.errors import DeclarationError, TargetExistsError


class Location:
    """A file or directory on any Hadoop-compatible file system (local, HDFS, an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self.path}/{child}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, which may be a glob."""
        matches = self._fs.globStatus(self._path) or ()
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def file_versions(self) -> list[tuple[str, int, int]]:
        """Return the path, size and modification time of every file at or under this path, which may be a glob."""
        versions = []
        pending = list(self._fs.globStatus(self._path) or ())
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._fs.listStatus(status.getPath())
            else:
                versions.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return sorted(versions)

    def contains(self, other: Location) -> bool:
        """Return whether `other` is this location or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path}/")

    def children(self) -> list[Location]:
        """List the directory entries that Spark does not treat as hidden, sorted by name."""
        names = sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [
            self / name
            for name in names
            if not name.startswith("." if "=" in name else (".", "_"))
        ]

    def last_match(self, pattern: str) -> Location | None:
        """Return the last directory entry, by name, that matches a glob pattern, or None if there is no match."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. It must not already exist."""
        temp_file = Location(
            self._spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(text.encode("utf-8"))
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Raise `TargetExistsError` rather than overwrite the target."""
        if target.exists():
            raise TargetExistsError(f"{target.path} already exists")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """An unused path below the shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a session in a single process may leave that setting out. It then works in the folder that the environment
    variable TALLYFLOW_WORK_DIR names, or else in its warehouse. The session itself is never changed.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise DeclarationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = (
            os.environ.get("TALLYFLOW_WORK_DIR")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/tallyflow-work"
        )
    return Location(spark, f"{root}/{label}-{uuid4().hex}").path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the checkpoint directory and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics,
    so that later joins broadcast the result only when it is small.
    """
    return _materialize(new_checkpoint_path(rows.sparkSession, label), rows)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the staging directory when the context exits."""
    staging_dir = Location(
        rows.sparkSession, new_checkpoint_path(rows.sparkSession, label)
    )
    try:
        yield _materialize(staging_dir.path, rows)
    finally:
        staging_dir._fs.delete(staging_dir._path, True)


class RollingCheckpoint:
    """Checkpoints a job's successive results, deleting each checkpoint once the next has been written."""

    def __init__(self, label: str):
        self._label = label
        self._last: Location | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        checkpoint_dir = Location(
            rows.sparkSession, new_checkpoint_path(rows.sparkSession, self._label)
        )
        materialized_df = _materialize(checkpoint_dir.path, rows)
        if self._last:
            self._last._fs.delete(self._last._path, True)
        self._last = checkpoint_dir
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk for the duration of the context. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
