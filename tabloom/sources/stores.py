"""Stored stages: versioned Parquet tables with commit markers.

A stage is a folder of immutable versions. Writing never deletes: each write
goes to a new version folder and becomes visible only when its commit marker
is created, so a reader never sees a half-written table and a job stopped
midway leaves the last committed version in place. Markers are created with
``overwrite=False``; a marker that already exists means that version was
committed before, which makes retried writes (for example a replayed
micro-batch) idempotent.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Short tag of the files in a folder, from their names, sizes and times; it changes when any of them does."""
    fs, jpath = _fs(spark, path)
    found = []
    for status in fs.listStatus(jpath):
        held = fs.getContentSummary(status.getPath())
        found.append((str(status.getPath().getName()), status.getModificationTime(), held.getLength(), held.getFileCount()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:12]


def content_tag(df: DataFrame) -> str:
    """Short tag of a table's rows in any order; one pass that leaves one row a task."""
    row = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    found = df.agg(F.count(F.lit(1)), F.sum(row), F.sum(F.pmod(row, F.lit(1_000_003)))).first()
    return hashlib.sha1(repr((df.columns, *found)).encode()).hexdigest()[:16]


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that is never seen half-written; False when it already exists."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return False
    folder, _, name = path.rpartition("/")
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_drafts/{name}-{uuid.uuid4().hex[:8]}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return bool(fs.rename(draft, jpath))


def read_marker(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class Stage:
    """A named, versioned table inside a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.folder}/_commits"

    def versions(self) -> list[str]:
        """Names of the commit markers, oldest first: a running number, then the version's own name."""
        names = [n for n in list_names(self.spark, self._commits) if n[0] != "_"]
        return sorted(names, key=lambda n: int(n.split("-", 1)[0]))

    def latest_path(self) -> str | None:
        versions = self.versions()
        if not versions:
            return None
        return read_marker(self.spark, f"{self._commits}/{versions[-1]}")

    def exists(self) -> bool:
        return self.latest_path() is not None

    def read(self) -> DataFrame:
        path = self.latest_path()
        if path is None:
            raise FileNotFoundError(f"no committed version in {self.folder}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, version: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version and commit it; returns the stored table.

        With an explicit ``version`` that is already committed, nothing is
        written and the committed table is returned.
        """
        name = version or uuid.uuid4().hex[:12]
        committed = self.versions()
        for marker in committed:
            if version is not None and marker.split("-", 1)[1] == version:
                return self._table(read_marker(self.spark, f"{self._commits}/{marker}"), df)
        number = int(committed[-1].split("-", 1)[0]) + 1 if committed else 1
        marker = f"{self._commits}/{number:09d}-{name}"
        data_path = f"{self.folder}/data/{name}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data_path)
        if not create_marker(self.spark, marker, data_path):
            data_path = read_marker(self.spark, marker)
        return self._table(data_path, df)

    def _table(self, path: str, like: DataFrame) -> DataFrame:
        """The stored table; a partitioned one without rows has no file that tells its schema."""
        return self.spark.read.schema(like.schema).parquet(path)


def materialize(spark: SparkSession, folder: str, build: Callable[[], DataFrame], force: bool = False,
                inputs: str = "") -> DataFrame:
    """Reuse the stored stage when it was built from the same inputs and is not forced; else build, store and reread it.

    ``inputs`` is the ``fingerprint`` of what the stage is built from. A
    rebuild writes a complete new version, which then replaces the old one
    for every later reader.
    """
    stage = Stage(spark, folder)
    versions = stage.versions()
    if not force and versions and versions[-1].split("-", 1)[1].startswith(f"{inputs}."):
        return stage.read()
    return stage.write(build(), version=f"{inputs}.{uuid.uuid4().hex[:12]}")


def upsert(stage: Stage, updates: DataFrame, keys: Sequence[str], version: str | None = None) -> DataFrame:
    """Replace the rows of every key present in ``updates``; other keys keep their rows.

    The key set of ``updates`` is joined, not collected, so deliveries of any
    size merge without passing through the driver. Rerunning the same
    delivery produces the same table.
    """
    keys = list(keys)
    if not stage.exists():
        return stage.write(updates, version=version)
    current = stage.read()
    touched = updates.select(*keys).distinct()
    kept = current.join(touched, keys, "left_anti")
    return stage.write(kept.unionByName(updates.select(*current.columns)), version=version)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a CSV folder with a header. ``single_file`` only for small reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_predictions(df: DataFrame, path: str, id_col: str, prediction_col: str,
                      id_name: str | None = None, prediction_name: str | None = None,
                      as_integer: bool = False) -> str:
    """(id, prediction) CSV; ``as_integer`` truncates predictions to whole numbers."""
    pred = F.col(prediction_col)
    if as_integer:
        pred = pred.cast("long")
    out = df.select(F.col(id_col).alias(id_name or id_col), pred.alias(prediction_name or prediction_col))
    return write_csv(out, path)
