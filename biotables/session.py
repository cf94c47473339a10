"""Session helpers: loading the source tables and cutting lineage safely."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sheet_cells",
    "workbooks",
    "sample_ids",
    "stations",
    "taxon_register",
    "term_vocabulary",
    "survey_pages",
    "workbook_files",
    "flat_surveys",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessors for the source tables found under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The value comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Jobs refuse to run without one rather than fall back to a
    machine-local folder that a lost executor would take with it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df: DataFrame) -> DataFrame:
    """Like ``reliable_checkpoint``, as Parquet: for tables with a row for many cells.

    The files take a small part of the space that the rows take in memory.  Spark
    judges by the files, so joins with the result should rule out a broadcast.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs that run Python on executors (pandas UDFs) call this first.  The
    package is zipped once per application and handed to ``addPyFile``, which
    serves it to every executor.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    work = tempfile.mkdtemp(prefix="biotables-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(work, "biotables"), "zip", os.path.dirname(pkg_dir), "biotables"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
