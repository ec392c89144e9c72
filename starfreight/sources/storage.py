"""A versioned table store on any Hadoop-compatible filesystem.

Each write goes to a new version folder, and a version becomes visible only
once its commit marker is written, after all of its tables.  Readers take the
newest committed version, so they see either the previous set of tables or
the new one, never a mix, and a job stopped half way leaves nothing visible.
Nothing is deleted: older versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMIT_MARKER = "_committed.json"

# Independent tables are written by concurrent Spark jobs, so small tables do
# not leave the cluster idle while they wait their turn.
WRITE_THREADS = 4


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files right in ``path``; empty when it does not exist."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Every visible file at or below ``path``, with its size and modification time."""
    fs, root = file_system(spark, path)
    found: dict[str, str] = {}
    # Folders are listed one by one: a recursive listing also looks up the rights of every
    # file, for which a local file system may start a process each time.
    left = [root] if fs.exists(root) else []
    while left:
        for status in fs.listStatus(left.pop()):
            file = status.getPath()
            if status.isDirectory():
                left.append(file)
            elif not (name := str(file.toString())).rsplit("/", 1)[-1].startswith(("_", ".")):
                found[name] = f"{status.getLen()}|{status.getModificationTime()}"
    return found


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if it already exists."""
    fs, p = file_system(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a temporary name and rename it to ``path``."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    write_text(spark, tmp, text)
    fs, src = file_system(spark, tmp)
    _, dst = file_system(spark, path)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {path}")


# Version of the layout of the engine's own tables; changing it gives every
# set of inputs a fresh workspace, so tables written in an older layout are
# never read as current ones.
LAYOUT_VERSION = "3"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the size, file count and modification time of inputs.

    Two runs over unchanged inputs get the same fingerprint; replacing or
    appending input files changes it.
    """
    h = hashlib.sha1(f"layout {LAYOUT_VERSION}\n".encode())
    for path in paths:
        fs, p = file_system(spark, path)
        status = fs.getFileStatus(p)
        summary = fs.getContentSummary(p)
        h.update(
            f"{status.getPath()}|{summary.getLength()}|{summary.getFileCount()}|"
            f"{status.getModificationTime()}\n".encode()
        )
    return h.hexdigest()[:16]


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def run_concurrently(tasks: list[Callable[[], object]], threads: int = WRITE_THREADS) -> list:
    """Run independent Spark actions from a small thread pool; results in order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


class VersionedStore:
    """Sets of tables written together under ``root/<version>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: str, table: str) -> str:
        return f"{self.root}/{version}/{table}"

    def write(self, version: str, table: str, df: DataFrame) -> str:
        """Write one table of an uncommitted version (a fresh folder)."""
        path = self.path(version, table)
        df.write.mode("errorifexists").parquet(path)
        return path

    def write_all(self, version: str, tables: dict[str, DataFrame]) -> None:
        """Write several independent tables of one version concurrently."""
        run_concurrently([
            (lambda n=name, d=df: self.write(version, n, d)) for name, df in tables.items()
        ])

    def commit(self, version: str, info: dict[str, str] | None = None) -> None:
        """Make ``version`` visible by publishing its marker, after all its tables."""
        body = json.dumps({"version": version, **(info or {})}, sort_keys=True)
        publish_text(self.spark, self.path(version, COMMIT_MARKER), body)

    def committed_versions(self) -> list[str]:
        return [
            v for v in list_dirs(self.spark, self.root)
            if exists(self.spark, self.path(v, COMMIT_MARKER))
        ]

    def latest(self) -> str | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def read(self, version: str, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(version, table))

    def info(self, version: str) -> dict[str, str]:
        return json.loads(read_text(self.spark, self.path(version, COMMIT_MARKER)))
