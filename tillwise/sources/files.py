"""File sinks and small file-system helpers on the Hadoop FileSystem API.

Outputs are replaced whole. A multi-output stage is marked complete by a
marker file written only after every output is committed, so a reader never
takes a half-written stage for a finished one.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas

COMPLETE_MARKER = "_STAGE_COMPLETE"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file (a marker or a pointer) in one step.

    The text is written under another name and renamed, so a reader sees the
    old file or the new one, never a part.
    """
    fs, p = _fs_path(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    overwrite = sc._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    source, target = fs.makeQualified(p), fs.makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(source.toUri(), sc._jsc.hadoopConfiguration()).rename(
        source, target, overwrite)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers pass only folders that they wrote in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def source_identity(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, lengths and modification times of all files under ``paths``.

    It changes when a table is replaced or appended to, so results kept for
    reuse can be tied to the data they came from. Absent paths count as empty.
    """
    found = []
    for path in paths:
        if path_exists(spark, path):
            fs, p = _fs_path(spark, path)
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(found)).encode()).hexdigest()[:16]


# Keys are exact text: nothing is trimmed, and quotes are doubled so that
# backslashes and line breaks inside a value come back as they were.
_EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(quoteAll=True, **_EXACT_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(multiLine=True, **_EXACT_CSV).csv(path)


def export_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored as Parquet under ``path`` and exported as CSV beside it; returns the Parquet table.

    Later stages read the Parquet copy; the CSV is for people and spreadsheets.
    """
    df.write.mode("overwrite").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    write_csv(table, f"{path}_csv")
    return table


def write_json_record(df: DataFrame, path: str) -> None:
    """A small result as JSON lines that keep null fields."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_recommendations(spark: SparkSession, path: str | None) -> DataFrame:
    """Recommendations CSV with a declared schema (keys as text).

    An absent path or a header-only file gives an empty table.
    """
    schema = schemas.RECOMMENDATIONS
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_csv(spark, path, schema)


def read_price_proposals(spark: SparkSession, path: str) -> DataFrame:
    """External price proposals; an absent table means that nothing was proposed."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.PRICE_PROPOSALS)
    return spark.read.schema(schemas.PRICE_PROPOSALS).parquet(path)
