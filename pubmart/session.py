"""Session helpers: a configured local session and a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pubmart") -> SparkSession:
    """A local session configured like the library expects on a cluster.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed join partitions; timestamps are read and written in UTC.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where the setting is absent and Spark runs in local mode, a new temporary
    folder is taken and set as the checkpoint folder; on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="pubmart-")
    sc.setCheckpointDir(root)
    return root


#: Folders handed out by this process, oldest first.
_run_dirs: list[str] = []


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    _run_dirs.append(f"{checkpoint_root(spark)}/pubmart-runs/{label}-{uuid.uuid4().hex}")
    return _run_dirs[-1]


@contextmanager
def noted_run_dirs() -> Iterator[list[str]]:
    """A list that, after the block, names the folders handed out within it."""
    made: list[str] = []
    before = len(_run_dirs)
    yield made
    made += _run_dirs[before:]


def remove_run_dirs(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders of this process; only call once nothing reads their tables."""
    for folder in set(folders) & set(_run_dirs):
        Workspace(spark, folder).drop()
        _run_dirs.remove(folder)


class Workspace:
    """A folder of intermediate tables for one job, under the checkpoint folder.

    :meth:`put` writes a DataFrame as Parquet and returns a DataFrame that
    reads it back. That cuts the lineage: later steps that use the table
    several times read it instead of recomputing it, and a lost executor
    costs a re-read, not a re-run of everything before.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, "work")
        self._names: set[str] = set()

    def put(self, name: str, df):
        stem, n = name, 1
        while name in self._names:
            n += 1
            name = f"{stem}-{n}"
        self._names.add(name)
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    def drop(self) -> None:
        """Remove this workspace's folder; only call once nothing reads its tables."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(path, True)


def keep_lazy(name: str, df):
    """A stand-in for :meth:`Workspace.put` that keeps the plan lazy."""
    return df
