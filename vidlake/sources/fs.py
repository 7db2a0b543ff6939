"""Thin helpers over the Hadoop FileSystem API, so paths work on any storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    p = hadoop_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_uri(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as it appears in ``_metadata.file_path``."""
    p = hadoop_path(spark, path)
    return filesystem(spark, path).makeQualified(p).toUri().toString()


def path_part(spark: SparkSession, path: str) -> str:
    """The decoded path component of a qualified path, as ``uri_path`` gives for scanned files."""
    p = hadoop_path(spark, path)
    return str(filesystem(spark, path).makeQualified(p).toUri().getPath())


def file_count(spark: SparkSession, folder: str) -> int:
    """Number of files below a folder, from one content-summary call (no listing into Python)."""
    if not exists(spark, folder):
        return 0
    return int(filesystem(spark, folder).getContentSummary(hadoop_path(spark, folder)).getFileCount())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(hadoop_path(spark, path)))


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[tuple[str, int]]:
    """(qualified path, length) of the data files below a folder, hidden files excluded."""
    fs = filesystem(spark, folder)
    root = hadoop_path(spark, folder)
    if not fs.exists(root):
        return []
    it, above = fs.listFiles(root, recursive), len(root.toUri().getPath())
    found = []
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        rel = p.toUri().getPath()[above:]
        if any(seg.startswith(("_", ".")) for seg in rel.split("/") if seg):
            continue
        found.append((p.toString(), int(status.getLen())))
    return found


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs = filesystem(spark, target)
    t = hadoop_path(spark, target)
    fs.mkdirs(t.getParent())
    if not fs.rename(hadoop_path(spark, source), t):
        raise IOError(f"could not move {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (headers, markers) with the given UTF-8 text."""
    fs = filesystem(spark, path)
    out = fs.create(hadoop_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file such as a marker."""
    return "\n".join(r["value"] for r in spark.read.text(path, wholetext=True).collect())
