"""Small file-system helpers over the Hadoop FileSystem API.

They work on any path scheme the cluster supports (local, HDFS, object
stores), which plain ``os`` calls would not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the plain files directly under ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(jpath) if s.isFile()]


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path`` (0 when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(jpath).getLength()) if fs.exists(jpath) else 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests) atomically enough for one writer."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    jdst = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    return bool(fs.rename(jsrc, jdst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.setTimes(jpath, int(epoch_millis), -1)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds files or partition folders (hidden and marker files aside)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    return any(not s.getPath().getName().startswith((".", "_")) for s in fs.listStatus(jpath))
