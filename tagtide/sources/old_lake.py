"""Lakes of the first exporters: daily and monthly files side by side in month folders.

Their files disagree on types.  Creation times have no time zone and come in
nanoseconds or microseconds, monthly files also hold a ``date`` column that
clashes with the folder's, and a column of only nulls has no type.  Spark reads
one schema per scan and no nanosecond timestamps, so Arrow decodes the files
inside tasks and brings them to the core columns there.  Tasks share the work by
row groups, so one large file does not end up in one task.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.config import CORE_COLUMNS
from tagtide.sinks.lake import write_parallelism

TYPES = {"title": pa.string(), "tags": pa.string(), "creation_date": pa.timestamp("us")}


def open_file(path: str) -> pq.ParquetFile:
    """A Parquet file by the path that Spark lists; only its footer is read."""
    if re.match("(file:)?/", path):
        return pq.ParquetFile(path.removeprefix("file:").replace("//", "/"))
    system, inner = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return pq.ParquetFile(system.open_input_file(inner))


def _core_columns(part: pa.RecordBatch, source_file: str) -> pa.RecordBatch:
    # Digits below a microsecond are cut, not an error.
    columns = [part.column(c).cast(TYPES.get(c, pa.int64()), safe=c != "creation_date") for c in CORE_COLUMNS]
    at = CORE_COLUMNS.index("creation_date")
    columns[at] = columns[at].cast(pa.timestamp("us", tz="UTC"))
    return pa.RecordBatch.from_arrays([*columns, pa.array([source_file] * part.num_rows, pa.string())],
                                      names=[*CORE_COLUMNS, "source_file"])


def read_old_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every stored row: core columns, ``date`` (the folder's month) and ``source_file`` (path below the root).

    Every task must reach the lake's files, as it does when Spark reads them.
    """
    def row_groups(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                count = open_file(path).num_row_groups
                yield pa.RecordBatch.from_arrays([pa.array([path] * count, pa.string()), pa.array(range(count), pa.int32())],
                                                 ["path", "row_group"])

    def decode(batches):
        for batch in batches:
            for path, group in zip(batch.column("path").to_pylist(), batch.column("row_group").to_pylist()):
                name = re.search("date=[^/]+/[^/]+$", path).group()
                for part in open_file(path).iter_batches(row_groups=[group], columns=list(CORE_COLUMNS)):
                    yield _core_columns(part, name)

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(lake_root).select("path"))
    groups = files.mapInArrow(row_groups, "path string, row_group int").repartition(
        write_parallelism(spark), "path", "row_group")
    schema = ("id bigint, title string, creation_date timestamp, tags string, score bigint, answer_count bigint, "
              "source_file string")
    return groups.mapInArrow(decode, schema).select(
        *CORE_COLUMNS, F.to_date(F.regexp_extract("source_file", "^date=([^/]+)", 1)).alias("date"), "source_file")
