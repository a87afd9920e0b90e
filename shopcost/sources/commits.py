"""Commit markers: small files that say which outputs of a job are complete.

A job writes its data first and a marker last. Readers only trust data named by a marker,
so a job stopped half way leaves nothing visible and a rerun neither loses nor repeats
rows. Markers are written to a temporary name and renamed into place, which is atomic on
HDFS and on object stores with a single PUT. All file access goes through Hadoop's
FileSystem of the session, so the same code works on local disk, HDFS or cloud storage.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def new_run_id() -> str:
    """A unique, time-ordered id for one run of a job."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_marker(spark: SparkSession, folder: str, name: str, payload: dict) -> None:
    """Atomically create ``folder/name`` holding ``payload`` as JSON."""
    fs, final = _fs(spark, f"{folder.rstrip('/')}/{name}")
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_tmp.{name}.{uuid.uuid4().hex}")
    fs.mkdirs(final.getParent())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise IOError(f"could not commit marker {name} in {folder}")


def _payload(spark: SparkSession, path: str) -> dict:
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads("".join(iter(reader.readLine, None)))
    finally:
        stream.close()


def _committed(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_names(spark, folder) if not n.startswith(("_tmp.", "."))]


def read_markers(spark: SparkSession, folder: str) -> list[tuple[str, dict]]:
    """(name, payload) of every committed marker of ``folder``, in name order."""
    return [(n, _payload(spark, f"{folder.rstrip('/')}/{n}")) for n in _committed(spark, folder)]


def last_marker(spark: SparkSession, folder: str) -> dict | None:
    """The payload of the latest marker; the others aren't opened."""
    names = _committed(spark, folder)
    return _payload(spark, f"{folder.rstrip('/')}/{names[-1]}") if names else None
