"""Small files through the Hadoop file system of the session, so that the
same code reads and writes local folders, HDFS or object stores."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def file_count(spark: SparkSession, path: str) -> int:
    """The number of files below folder ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getFileCount())


def files_size(spark: SparkSession, urls: list[str]) -> int:
    """The bytes of the files that ``DataFrame.inputFiles`` names."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(url)) for url in urls]
    return sum(int(p.getFileSystem(conf).getFileStatus(p).getLen()) for p in paths)


def revision(spark: SparkSession, *paths: str) -> str:
    """A short name for the present content of files or folders: it changes
    when a file is added, removed, resized or written anew."""
    stamps = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            stamps.append(f"{f.getPath().toUri().getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(stamps)).encode()).hexdigest()[:16]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
