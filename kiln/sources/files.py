"""File readers and writers: delimited text, filtered and tagged text, whole files.

Readers of text tables are Spark file scans, so files are listed once, packed into
splits by size (``spark.sql.files.maxPartitionBytes``) and read in parallel;
the file path and size come from the scan's ``_metadata`` column, and filters
on it prune files before they are opened.

A file scan keeps the whole listing in the driver, which millions of small files
would fill. The jobs for those (``lines_with_offsets``, ``compact_files`` and
``pack_files``) therefore list folders and open files in tasks.
"""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: StructType | str, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Delimited records with an explicit schema; headers (one per file) and blank lines are skipped.

    Empty fields read as null. Fields are not quoted.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
              .option("quote", "\u0000").option("mode", "FAILFAST")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    return reader.csv(path)


def _lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines split at line feeds only (a carriage return stays part of its line)."""
    return spark.read.option("lineSep", "\n").text(path)


def read_matching_files(spark: SparkSession, path: str, regex: str | None = None,
                        min_size: int | None = None) -> DataFrame:
    """Lines of the files whose whole path matches ``regex`` and whose size exceeds ``min_size``.

    Both tests are optional. Columns: file (the file name) and line.
    """
    df = _lines(spark, path).select("value", "_metadata.file_path", "_metadata.file_name", "_metadata.file_size")
    if regex is not None:
        df = df.filter(F.col("file_path").rlike(f"^(?:{regex})$"))
    if min_size is not None:
        df = df.filter(F.col("file_size") > min_size)
    return df.select(F.col("file_name").alias("file"), F.col("value").alias("line"))


def read_tagged(spark: SparkSession, paths: Sequence[str], tags: Mapping[str, str]) -> DataFrame:
    """Non-empty lines of several inputs, tagged by the folder they came from.

    A line takes the tag of the first ``tags`` key found in the path of the folder
    holding its file, at any depth; lines of untagged folders are dropped.
    """
    df = _lines(spark, list(paths)).select("value", "_metadata.file_path")
    folder = F.regexp_replace("file_path", "/[^/]*$", "")
    tag: Column | None = None
    for needle, value in tags.items():
        hit = folder.contains(needle)
        tag = F.when(hit, F.lit(value)) if tag is None else tag.when(hit, F.lit(value))
    return (df.filter(F.col("value") != "").select(tag.alias("tag"), F.col("value").alias("line"))
            .filter(F.col("tag").isNotNull()))


LISTING_SCHEMA = "path string, length bigint, is_folder boolean"
LISTED_TOGETHER = 10_000
# Rows read from files leave a task in groups of about this many bytes.
GROUP_BYTES = 8 * 1024 * 1024


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))


def _list_folders(folders: DataFrame, store: fs.FileSystem, recursive: bool) -> DataFrame:
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(folder, recursive=recursive))
                for i in range(0, len(found), LISTED_TOGETHER):
                    part = found[i:i + LISTED_TOGETHER]
                    yield pa.record_batch({"path": pa.array([x.path for x in part], pa.string()),
                                           "length": pa.array([x.size or 0 for x in part], pa.int64()),
                                           "is_folder": pa.array([x.type == fs.FileType.Directory for x in part])})

    return folders.select("path").mapInArrow(entries, LISTING_SCHEMA)


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def list_files(spark: SparkSession, path: str, hidden: bool = False) -> DataFrame:
    """Path and length of every file under ``path``, at any depth; each folder in it is listed by a task.

    Files and folders whose names start with '_' or '.' are left out unless ``hidden``.
    """
    store, root = _store(path)
    top = _list_folders(spark.createDataFrame([(root,)], "path string"), store, recursive=False)
    folders = top.filter("is_folder").repartition(_tasks(spark), "path")
    found = top.unionByName(_list_folders(folders, store, recursive=True)).filter("NOT is_folder")
    if not hidden:
        found = found.filter(~F.substring("path", len(root) + 1, 1 << 30).rlike("(^|/)[_.]"))
    return found.select("path", "length")


def _read_files(spark: SparkSession, path: str, read: Callable[[fs.FileSystem, str], Iterator[tuple]],
                schema: pa.Schema, ddl: str, hidden: bool = False) -> DataFrame:
    """The rows that ``read`` finds in each file under ``path``; the last field of a row is its bytes."""
    store = _store(path)[0]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def group():
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

        held, size = [], 0
        for batch in batches:
            for file in batch.column("path").to_pylist():
                for row in read(store, file):
                    held.append(row)
                    size += len(row[-1]) + 100
                    if size > GROUP_BYTES:
                        yield group()
                        held, size = [], 0
        if held:
            yield group()

    return list_files(spark, path, hidden).repartition(_tasks(spark)).mapInArrow(rows, ddl)


def _lines_of(store: fs.FileSystem, path: str) -> Iterator[tuple[str, int, bytes]]:
    name, offset = path.rsplit("/", 1)[-1], 0
    with store.open_input_stream(path) as stream:
        for line in io.BufferedReader(stream):
            yield name, offset, line.removesuffix(b"\n")
            offset += len(line)


def lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file with the byte offset of its start in its own file.

    Lines are the pieces between line feeds; the empty piece after a final
    line feed is not a line, so an empty file has none. Files are read line by
    line, so neither their number nor their size has to fit in memory.
    """
    schema = pa.schema({"file": pa.string(), "offset": pa.int64(), "line": pa.binary()})
    found = _read_files(spark, path, _lines_of, schema, "file string, offset bigint, line binary")
    return found.withColumn("line", F.col("line").cast("string"))


def input_size(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    return int(list_files(spark, path).agg(F.sum("length")).first()[0] or 0)


def compact_files(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite the lines of many small files as about size/target files of about ``target_bytes`` each.

    Lines are read at line feeds and written back with one line feed each, so
    every record survives once. All tasks read, however few files are written.
    Returns the number of output files requested.
    """
    n = max(1, math.ceil(input_size(spark, src) / target_bytes))
    (lines_with_offsets(spark, src).select("line").repartition(n)
     .write.mode("errorifexists").option("lineSep", "\n").text(dst))
    return n


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return _lines(spark, path).select(F.col("value").alias("line"))


def _content_of(store: fs.FileSystem, path: str) -> Iterator[tuple[str, bytes]]:
    with store.open_input_stream(path, compression=None) as stream:
        yield path.rsplit("/", 1)[-1], stream.read()


def pack_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Pack every file under ``src``, empty and hidden ones too, into one Parquet container of (name, content)."""
    schema = pa.schema({"name": pa.string(), "content": pa.binary()})
    packed = _read_files(spark, src, _content_of, schema, "name string, content binary", hidden=True)
    packed.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace the folder at ``path`` with the rows as delimited text; nulls as empty fields."""
    (df.write.mode("overwrite").option("sep", sep).option("nullValue", "").option("emptyValue", "")
     .option("quote", "\u0000").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def pipe_lines(df: DataFrame, col: str, command: str) -> DataFrame:
    """Stream each partition's lines through an external command; its output lines become rows."""
    spark = df.sparkSession
    piped = df.select(col).rdd.map(lambda r: r[0] if r[0] is not None else "").pipe(command, checkCode=True)
    return spark.createDataFrame(piped.map(lambda s: (s,)), "line string")
