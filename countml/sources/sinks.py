"""Where jobs write their tables, and how they write them safely.

Every job writes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so outputs and lineage cuts survive the loss of an
executor. A local session without that setting (tests, a laptop) gets a
private folder of its own; a cluster session without it is an error, because
a machine-local folder would not be visible to other executors.

Writers never delete what they did not create: each run writes into a fresh
folder, and tables that are replaced part by part (partitioned overwrite,
per-epoch stream output) only ever replace partitions written by the same job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir`` of the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder for job outputs")
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="countml-")
        spark.conf.set("spark.checkpoint.dir", _LOCAL_ROOT[key])
        sc.setCheckpointDir(_LOCAL_ROOT[key])
    return _LOCAL_ROOT[key]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_dir(spark)}/countml/{job}/run-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, job: str, key: str) -> str:
    """A folder that a job finds again on its next run (for resumable jobs)."""
    return f"{work_dir(spark)}/countml/{job}/{key}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new folder and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    This is Spark's dynamic partition overwrite: writing one model again
    replaces that model's folder and nothing else.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between training rounds and before iterative jobs, so a lost
    executor recomputes from the checkpoint rather than from the scans.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a completed-round flag)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).create(p, True).close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Jobs that run NumPy code in tasks send model objects defined here; the
    workers unpickle them by module name. A zip of the package
    is written on the driver and sent to the executors with ``addPyFile``, the
    same as ``--py-files`` at submit time, so any checkpoint folder will do.
    """
    sc = spark.sparkContext
    # Spark runs one task per core: keep NumPy's BLAS to one thread per task
    # instead of every task starting a thread per core.
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        sc.environment.setdefault(var, "1")
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    import countml
    pkg = os.path.dirname(os.path.abspath(countml.__file__))
    local = os.path.join(tempfile.mkdtemp(prefix="countml-"), f"countml-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(local, "w") as zf:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(local)
    _SHIPPED.add(sc.applicationId)
