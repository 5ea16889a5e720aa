"""Publishing tables under final names without exposing half-written data.

A table is written to a staging folder next to its final location and then
moved into place with file-system renames.  Readers of the final name see the
previous complete copy, or nothing for the instant between the two renames,
never a partial write.  A stopped run leaves at most an unused staging folder;
running again publishes complete copies over the old ones, so no row is
duplicated.  Folder operations go through Hadoop's ``FileSystem`` so the same
code works for local paths and cluster file systems.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _sibling(path: str, folder: str, name: str) -> str:
    parent, _, leaf = path.rstrip("/").rpartition("/")
    return f"{parent}/{folder}/{leaf}-{name}"


def publish(spark: SparkSession, df: DataFrame, path: str,
            write: Callable[[DataFrame, str], None] | None = None) -> str:
    """Write ``df`` and move it into ``path``, replacing an earlier copy.

    ``write(df, staging_path)`` performs the write (Parquet by default).
    Returns ``path``.
    """
    run = uuid.uuid4().hex[:12]
    staging = _sibling(path, "_staging", run)
    if write is None:
        df.write.mode("errorifexists").parquet(staging)
    else:
        write(df, staging)
    fs, final, jvm = _fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    retired = None
    if fs.exists(final):
        retired = jvm.org.apache.hadoop.fs.Path(_sibling(path, "_retired", run))
        fs.mkdirs(retired.getParent())
        if not fs.rename(final, retired):
            raise OSError(f"could not move {path} aside")
    fs.mkdirs(final.getParent())
    if not fs.rename(staged, final):
        if retired is not None:
            fs.rename(retired, final)
        raise OSError(f"could not publish {staging} as {path}")
    if retired is not None:
        # The earlier copy was moved aside by this run; drop it now.
        fs.delete(retired, True)
    return path


def publish_all(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str,
                write: Callable[[DataFrame, str], None] | None = None,
                max_parallel: int = 8) -> dict[str, str]:
    """Publish several tables as ``<out_dir>/<name>``, submitting the writes
    as concurrent Spark jobs so small tables do not leave the cluster idle
    while a large one is written.  Each table is still published atomically.
    """
    base = out_dir.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(frames)))) as pool:
        futures = {name: pool.submit(publish, spark, df, f"{base}/{name}", write)
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def leftover_copies(spark: SparkSession, path: str) -> list[str]:
    """Folders beside a table that stopped runs have left: half-written copies and earlier ones."""
    found = []
    for folder in ("_staging", "_retired"):
        fs, own, jvm = _fs(spark, _sibling(path, folder, ""))
        if fs.exists(own.getParent()):
            found += [s.getPath().toString() for s in fs.listStatus(own.getParent())
                      if s.getPath().getName().startswith(own.getName())]
    return sorted(found)


def restore(spark: SparkSession, path: str) -> None:
    """Put the earlier copy back if a run was stopped after moving it aside and before publishing the new one."""
    fs, final, jvm = _fs(spark, path)
    aside = [c for c in leftover_copies(spark, path) if "/_retired/" in c]
    if not fs.exists(final) and len(aside) == 1 and not fs.rename(jvm.org.apache.hadoop.fs.Path(aside[0]), final):
        raise OSError(f"could not restore {path} from {aside[0]}")
