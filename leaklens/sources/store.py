"""Versioned table writes that a stop or rerun cannot leave half done.

A table lives in a folder.  Each write goes to a fresh ``v-<id>`` subfolder;
only when Spark has committed it is the small ``_CURRENT`` pointer replaced
with that subfolder's name.  Readers follow the pointer, so a job that stops
mid-write leaves the previous version in place (no lost and no doubled rows),
and rerunning the job simply produces a new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leaklens.session import new_run_path

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: a stop at any point leaves the old or the new text."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, new = _fs(spark, f"{path}.{uuid.uuid4().hex[:8]}")
    out = fs.create(new, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(fs.makeQualified(new), target, how)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line).strip()
    finally:
        stream.close()


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and make it current; returns its path."""
    root = table_dir.rstrip("/")
    version = f"v-{uuid.uuid4().hex[:16]}"
    # Only the JSON writer knows the option: its records keep their null fields.
    writer = df.write.mode("errorifexists").format(fmt).option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root}/{version}")
    _write_text(df.sparkSession, f"{root}/{POINTER}", version)
    return f"{root}/{version}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of this run: worked out once, however often it is read.

    Spark knows the size of a written table when it plans a join, so it broadcasts a small one
    without shuffling the other side first, and shuffles both when the table has grown.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    root = table_dir.rstrip("/")
    version = _read_text(spark, f"{root}/{POINTER}")
    return None if not version else f"{root}/{version}"


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    path = current_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.format(fmt).load(path)
