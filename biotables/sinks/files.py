"""Small file-system helpers that work on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Path, size and time of change of every file under ``path``, in order."""
    fs, p = _fs(spark, path)
    found, it = [], fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        found.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (descriptors, markers), replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def first_line_of_first_part(spark: SparkSession, path: str, suffix: str = ".csv") -> str | None:
    """First line of the first data file under ``path`` (searched recursively)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    it = fs.listFiles(p, True)
    names = []
    while it.hasNext():
        status = it.next()
        name = str(status.getPath().getName())
        if name.endswith(suffix) and not name.startswith((".", "_")):
            names.append(str(status.getPath().toString()))
    if not names:
        return None
    _, first = _fs(spark, sorted(names)[0])
    stream = fs.open(first)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return None if line is None else str(line)
