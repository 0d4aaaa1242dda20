"""Session settings and the shared work folder for written tables.

Jobs write intermediate and gold tables under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent (a local run or a
test) does :func:`work_root` create a private folder and register it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: str | None = None

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC times, adaptive execution)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    work_root(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (pandas UDFs, applyInPandas), once per context."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="pumpsignal-pkg-")
    archive = os.path.join(folder, "pumpsignal.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def work_root(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, read from the session.

    The cluster names it in ``spark.checkpoint.dir``; a session without one (a
    local run or a test) gets a private folder once.
    """
    global _LOCAL_ROOT
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        if _LOCAL_ROOT is None:
            _LOCAL_ROOT = tempfile.mkdtemp(prefix="pumpsignal-")
        root = _LOCAL_ROOT
    spark.sparkContext.setCheckpointDir(root)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return str(jdir.get()).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later steps then read the same rows however often they run, also after an
    executor is lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_folder(spark: SparkSession, name: str, inputs: list[str]) -> str:
    """The folder of a job that resumes: the same in each session until one of the ``inputs`` changes."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for path in map(jvm.org.apache.hadoop.fs.Path, inputs):
        fs = path.getFileSystem(conf)
        state.append((path.toString(), fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()))
    return f"{os.path.dirname(work_root(spark))}/{name}-{hashlib.sha256(repr(state).encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
