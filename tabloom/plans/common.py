"""Shared plumbing of the jobs: lazy table access and stage folders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tabloom import __version__
from tabloom.session import job_dir, run_dir
from tabloom.sources.stores import Stage, fingerprint, materialize
from tabloom.sources.tables import SCHEMAS, read_raw, read_table


class Tables:
    """Raw tables of one input folder, read on first use with their declared schemas."""

    def __init__(self, spark: SparkSession, base: str, check: bool = True):
        self.spark = spark
        self.base = base.rstrip("/")
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in SCHEMAS:
                self._cache[name] = read_table(self.spark, self.base, name, self.check)
            else:
                self._cache[name] = read_raw(self.spark, self.base, name)
        return self._cache[name]


class Job:
    """A job over one input folder: its stored stages and the side outputs of this run."""

    def __init__(self, spark: SparkSession, base: str, name: str):
        self.spark = spark
        self.base = base
        self.name = name
        self.tables = Tables(spark, base)

    @cached_property
    def folder(self) -> str:
        return f"{job_dir(self.spark, self.name, self.base)}/v{__version__}"

    @cached_property
    def inputs(self) -> str:
        return fingerprint(self.spark, self.base)

    @cached_property
    def run_folder(self) -> str:
        return run_dir(self.spark, self.name, self.base)

    def stage(self, name: str) -> Stage:
        return Stage(self.spark, f"{self.folder}/stages/{name}")

    def materialize(self, name: str, build, force: bool = False) -> DataFrame:
        """The stored stage, rebuilt when forced or when the input files have changed since."""
        return materialize(self.spark, f"{self.folder}/stages/{name}", build, force, self.inputs)

    def output(self, name: str) -> str:
        """Path of a side output of this run (never reused, never overwritten)."""
        return f"{self.run_folder}/{name}"

    def write_side(self, df: DataFrame, name: str) -> str:
        path = self.output(name)
        df.write.mode("errorifexists").parquet(path)
        return path
