"""Spark session settings and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: AQE re-plans joins and partition
# counts from measured sizes and splits skewed shuffle partitions; the
# session clock is UTC because every timestamp is read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Inferring constraints through many aliased expressions (the dump
    # parsers type two dozen fields per line) grows exponentially in the
    # optimizer; the inferred filters are not needed anywhere here.
    "spark.sql.constraintPropagation.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.gbhours.output.dir"


def build_session(master: str | None = None, app_name: str = "gbhours", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (existing sessions are reused)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Holds a session setting at ``value`` for the actions inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress store it there.  Only a
    local session (one machine) may leave it unset and gets a fresh folder;
    on a cluster a machine-local folder would scatter the files, so that
    raises ``ValueError``.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="gbhours-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


_SHARED_WITH: WeakSet[SparkContext] = WeakSet()


def share_package(spark: SparkSession) -> None:
    """Sends this package to the executors, for jobs whose Python tasks import it; once for each context."""
    sc = spark.sparkContext
    if sc not in _SHARED_WITH:
        package = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="gbhours-package-"), "gbhours")
        sc.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHARED_WITH.add(sc)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for written results: ``spark.gbhours.output.dir``, else under the checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "gbhours-output")
    return os.path.join(base, *parts)


class Scratch:
    """Intermediate tables of one run, in a new folder under the shared checkpoint folder.

    Storing a table cuts its lineage: a lost executor rereads the files
    instead of recomputing from the start.  ``drop`` removes a table that
    this object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = os.path.join(checkpoint_dir(spark), "gbhours-stages", f"{name}-{uuid.uuid4().hex}")
        self._written: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, str(len(self._written)))
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        written = next(path for table, path in self._written if table is stored)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back."""
    return Scratch(df.sparkSession, name).store(df)
