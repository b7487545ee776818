"""The seven-table warehouse and its versioned snapshot store.

Parquet files cannot be updated in place, so every load writes the seven
tables as a new version folder and then a commit marker. Readers take the
newest version that has a marker, so they see all seven tables change or
none; a load that fails part way leaves the previous version in force.

Layout under a store root::

    v-000000001/<table>/part-*.parquet   one folder per warehouse table
    v-000000001/_commit/                 JSON marker, written last

The marker lists the folder of every table, so a version that changes only
its extra tables can point at the previous version's warehouse folders
instead of copying them.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubmart import schemas

# Names of the snapshot tables as stored beside the feed, by warehouse table.
SNAPSHOT_FILES = {
    "fact_works": "wh_works",
    "dim_authors": "wh_authors",
    "dim_institutions": "wh_institutions",
    "dim_concepts": "wh_concepts",
    "bridge_work_authors": "wh_work_authors",
    "bridge_work_concepts": "wh_work_concepts",
    "bridge_work_citations": "wh_citations",
}

_VERSION_PREFIX = "v-"
_MARKER = "_commit"


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames."""

    dim_institutions: DataFrame
    dim_concepts: DataFrame
    dim_authors: DataFrame
    fact_works: DataFrame
    bridge_work_authors: DataFrame
    bridge_work_concepts: DataFrame
    bridge_work_citations: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.TABLE_NAMES}

    def register_views(self) -> None:
        """Expose the tables as temporary views under their warehouse names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> Warehouse:
        return cls(**{name: tables[name] for name in schemas.TABLE_NAMES})

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        return cls.from_tables(
            {name: spark.createDataFrame([], schema) for name, schema in schemas.WAREHOUSE.items()}
        )


def read_snapshot_files(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse stored as plain Parquet files named as in :data:`SNAPSHOT_FILES`."""
    return Warehouse.from_tables(
        {
            name: spark.read.schema(schemas.WAREHOUSE[name]).parquet(f"{folder}/{file}.parquet")
            for name, file in SNAPSHOT_FILES.items()
        }
    )


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of each table (stored rows, repeats included), one job for all."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in wh.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- snapshot store


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _versions(spark: SparkSession, root: str) -> list[int]:
    p, fs = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            suffix = name[len(_VERSION_PREFIX):]
            if suffix.isdigit():
                out.append(int(suffix))
    return sorted(out)


def _version_dir(root: str, version: int) -> str:
    return f"{root}/{_VERSION_PREFIX}{version:09d}"


@dataclass
class Snapshot:
    """A committed version of the warehouse with its load metadata.

    ``mark`` is the last applied page (None for an empty warehouse);
    ``resumable`` is False when the load trimmed its last page to a target.
    ``extra`` names further tables committed with the version. ``paths``
    lists, per table, the folders (relative to the store root) that hold its
    rows; ``distinct`` names the tables known to hold no repeated row or key.
    """

    root: str
    version: int
    mark: int | None
    resumable: bool
    warehouse: Warehouse
    extra: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, list[str]] = field(default_factory=dict)
    distinct: frozenset[str] = frozenset()
    buckets: int | None = None

    def bucket_rows(self, name: str, touched: set[int]) -> DataFrame:
        """The stored rows of the given buckets of a bucketed table."""
        folders = [p for p in self.paths[name] if _bucket_number(p) in touched]
        return _read_folders(self.warehouse.fact_works.sparkSession, self.root, folders, schemas.WAREHOUSE[name])


    def rows_beside(self, name: str, other: Snapshot) -> DataFrame:
        """The rows of a table that lie in folders which ``other``, of the same store, does not have."""
        if not self.paths or self.root != other.root:
            return getattr(self.warehouse, name)
        folders = [p for p in self.paths[name] if p not in set(other.paths.get(name, []))]
        return _read_folders(self.warehouse.fact_works.sparkSession, self.root, folders, schemas.WAREHOUSE[name])


# Tables stored in hash buckets of their key: a commit rewrites only the
# buckets whose keys its pages touch.
BUCKET_KEYS = {"fact_works": "work_id", "dim_authors": "author_id"}
DEFAULT_BUCKETS = 64
_BUCKET_COLUMN = "__bucket"


def bucket_of(key, buckets: int):
    """Bucket number of a key column: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _bucket_number(folder: str) -> int | None:
    tail = folder.rstrip("/").rsplit("/", 1)[-1]
    prefix = f"{_BUCKET_COLUMN}="
    return int(tail[len(prefix):]) if tail.startswith(prefix) else None


def _read_folders(spark: SparkSession, root: str, folders: list[str], schema=None) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{root}/{p}" for p in folders])


def _bucket_folders(spark: SparkSession, root: str, folder: str) -> list[str]:
    p, fs = _hadoop_path(spark, f"{root}/{folder}")
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(f"{folder}/{n}" for n in names if n.startswith(f"{_BUCKET_COLUMN}="))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose commit marker is complete, oldest first."""
    return [
        v for v in _versions(spark, root)
        if _exists(spark, f"{_version_dir(root, v)}/{_MARKER}/_SUCCESS")
    ]


def read_latest(spark: SparkSession, root: str) -> Snapshot | None:
    """The newest committed snapshot under ``root``, or None if there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    version = versions[-1]
    vdir = _version_dir(root, version)
    meta = json.loads(spark.read.text(f"{vdir}/{_MARKER}").first()["value"])
    paths = {name: ([p] if isinstance(p, str) else list(p)) for name, p in meta["tables"].items()}

    tables = {name: _read_folders(spark, root, paths[name], schema) for name, schema in schemas.WAREHOUSE.items()}
    extra = {name: _read_folders(spark, root, paths[name]) for name in meta.get("extra", [])}
    return Snapshot(
        root,
        version,
        meta.get("mark"),
        meta.get("resumable", True),
        Warehouse.from_tables(tables),
        extra,
        paths,
        frozenset(meta.get("distinct", [])),
        meta.get("buckets"),
    )


def _write_all(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the tables as concurrent Spark jobs; fail if any write fails.

    The jobs share the cluster, so small tables do not wait for large ones.
    """
    def write(item):
        name, df = item
        if _BUCKET_COLUMN in df.columns:
            # One shuffle by bucket; a bucket too large for one task is written by several.
            df.hint("rebalance", F.col(_BUCKET_COLUMN)).write.mode("errorifexists").partitionBy(_BUCKET_COLUMN).parquet(
                f"{folder}/{name}", compression="zstd"
            )
        else:
            df.write.mode("errorifexists").parquet(f"{folder}/{name}", compression="zstd")

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for future in [pool.submit(write, item) for item in tables.items()]:
            future.result()


def write_snapshot(
    spark: SparkSession,
    root: str,
    wh: Warehouse | None,
    *,
    mark: int | None,
    resumable: bool = True,
    extra: dict[str, DataFrame] | None = None,
    previous: Snapshot | None = None,
    appends: dict[str, DataFrame] | None = None,
    distinct: frozenset[str] | set[str] = frozenset(),
    touched: dict[str, set[int]] | None = None,
) -> Snapshot:
    """Write a new version, then its commit marker.

    ``wh`` holds full tables to write. A table named in ``appends`` is not
    rewritten: only its new rows are written, and the version keeps the
    folders of ``previous`` for the rest (:func:`compact` joins them). With
    ``wh`` None, tables not appended to are kept
    from ``previous`` by reference. ``distinct`` names the tables written
    free of repeated rows and keys.

    The fact table and the author history are stored in hash buckets of
    their key. A table named in ``touched`` is given in ``wh`` with the rows
    of the touched buckets only; the other buckets keep ``previous``'s
    folders.

    The version number follows every existing folder, committed or not, so a
    write that stopped part way is never reused or read.
    """
    existing = _versions(spark, root)
    version = (existing[-1] + 1) if existing else 1
    vname = _version_dir(root, version).rsplit("/", 1)[-1]
    vdir = f"{root}/{vname}"
    extra = extra or {}
    appends = dict(appends or {})
    if (wh is None or appends) and previous is None:
        raise ValueError("keeping or appending to tables needs a previous version")
    touched = touched or {}
    buckets = previous.buckets if previous is not None and previous.buckets else DEFAULT_BUCKETS
    if touched and (previous is None or previous.buckets is None):
        raise ValueError("rewriting touched buckets needs a bucketed previous version")
    paths: dict[str, list[str]] = {}
    outputs = dict(extra)
    for name in schemas.TABLE_NAMES:
        columns = schemas.WAREHOUSE[name].names
        if name in appends and previous.paths.get(name):
            outputs[name] = appends[name].select(*columns)
            paths[name] = previous.paths[name] + [f"{vname}/{name}"]
        elif wh is not None and name in BUCKET_KEYS:
            df = getattr(wh, name).select(*columns)
            outputs[name] = df.withColumn(_BUCKET_COLUMN, bucket_of(F.col(BUCKET_KEYS[name]), buckets))
            kept = [p for p in previous.paths[name] if _bucket_number(p) not in touched[name]] if name in touched else []
            paths[name] = kept
        elif wh is not None:
            outputs[name] = getattr(wh, name).select(*columns)
            paths[name] = [f"{vname}/{name}"]
        else:
            paths[name] = list(previous.paths[name])
    _write_all(outputs, vdir)
    for name in BUCKET_KEYS:
        if name in outputs:
            paths[name] = paths[name] + _bucket_folders(spark, root, f"{vname}/{name}")
    for name in extra:
        paths[name] = [f"{vname}/{name}"]
    meta = json.dumps(
        {
            "mark": mark,
            "resumable": resumable,
            "extra": sorted(extra),
            "tables": paths,
            "distinct": sorted(distinct),
            "buckets": buckets,
            "id": uuid.uuid4().hex,
        }
    )
    spark.createDataFrame([(meta,)], "value string").coalesce(1).write.text(f"{vdir}/{_MARKER}")
    return read_latest(spark, root)


def compact(spark: SparkSession, root: str) -> Snapshot:
    """Rewrite the newest snapshot so that every table lies in folders of one version.

    Commits only append to some tables, so their number of folders grows with
    the number of commits. Call this now and then; rows do not change.
    """
    latest = read_latest(spark, root)
    if latest is None:
        raise ValueError(f"no committed snapshot under {root}")
    return write_snapshot(
        spark,
        root,
        latest.warehouse,
        mark=latest.mark,
        resumable=latest.resumable,
        extra=latest.extra,
        previous=latest,
        distinct=latest.distinct,
    )


def create_warehouse(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> Snapshot:
    """The newest committed snapshot, first creating seven empty tables if none exists.

    ``buckets`` fixes, for a new store, how many key-hash buckets hold the
    fact table and the author history: more buckets make small commits
    rewrite less and give large writes more tasks.
    """
    latest = read_latest(spark, root)
    if latest is not None:
        return latest
    seed = Snapshot(root, 0, None, True, Warehouse.empty(spark), buckets=buckets)
    return write_snapshot(
        spark, root, Warehouse.empty(spark), mark=None, distinct=set(schemas.TABLE_NAMES), previous=seed
    )
