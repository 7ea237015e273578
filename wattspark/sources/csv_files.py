"""CSV export of readings per user, and import of files in that layout.

An export is a folder ``user_id=<id>`` per user under the target. Rows are
range-partitioned on ``(user_id, date, id)`` before writing, so one user's rows
may span several part files (a very active user is not written by one task);
the part files of a user, in name order, hold the rows oldest first, each with
the header ``date,company,kwh,co2_kg,notes``. Fields holding commas, quotes or
line breaks are quoted, with inner quotes doubled.

Spark forms the lines. The files are written through ``pyarrow.fs``, as Spark's own
writer takes tens of milliseconds for each new file where Hadoop has no native
library, and there are as many files as users.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspark.functions import co2_kg, round_exact
from wattspark.operators.numbering import number_within
from wattspark.operators.series import series_starts

# Ship this module's code with each task, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPORT_COLUMNS = ["date", "company", "kwh", "co2_kg", "notes"]
# Writer and reader options of the export layout: a header, RFC 4180 quoting,
# empty strings written bare, and no trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# Spark's name for a missing value in a folder name.
NO_USER = "__HIVE_DEFAULT_PARTITION__"
# Characters that a reader sets aside for each file. Most files hold one user's few kilobytes.
READ_BUFFER = 1 << 14
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
READ_SCHEMA = "date STRING, company STRING, kwh STRING, co2_kg STRING, notes STRING, user_id BIGINT"


def export_rows(usage: DataFrame) -> DataFrame:
    """Export lines per user: line number (date, then id), date, company, kWh
    as stored, CO2 rounded to 4 places, and notes with NULL as ''."""
    rows = usage.select(
        "user_id",
        "id",
        "date",
        "company",
        "kwh",
        round_exact(co2_kg("kwh"), 4).alias("co2_kg"),
        F.coalesce(F.col("notes"), F.lit("")).alias("notes"),
    )
    return number_within(rows, "user_id", "date", ["id"], "line_no").select(
        "user_id", "line_no", *EXPORT_COLUMNS, "id"
    )


def _lines_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([batch])
            starts = [*series_starts(rows, ["user_id"]), len(rows)]
            for a, b in zip(starts, starts[1:]):
                yield rows["user_id"][a].as_py(), "".join(rows["line"].slice(a, b - a).to_pylist()).encode()


def write_export(rows: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write export lines as one CSV folder per user under ``path``, which must not exist yet."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files, root = FileSystem.from_uri(path)
    if files.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(path)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(path)
        task = TaskContext.get()
        name = f"part-{task.partitionId():05}.csv"
        for user, texts in groupby(_lines_by_user(batches), itemgetter(0)):
            folder = f"{root}/user_id={NO_USER if user is None else user}"
            files.create_dir(folder)
            # Readers skip names with a dot in front, so they never see what a failed task leaves.
            unfinished = f"{folder}/.{name}-{task.taskAttemptId()}"
            with files.open_output_stream(unfinished) as out:
                out.write((",".join(EXPORT_COLUMNS) + "\n").encode())
                for _, text in texts:
                    out.write(text)
            files.move(unfinished, f"{folder}/{name}")
        yield from ()

    ordered = rows.repartitionByRange(n, "user_id", "line_no").sortWithinPartitions("user_id", "line_no")
    line = F.concat(F.to_csv(F.struct(*EXPORT_COLUMNS), CSV_OPTIONS), F.lit("\n"))
    ordered.select("user_id", line.alias("line")).mapInArrow(write, "user_id BIGINT").write.format("noop").mode("overwrite").save()


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV files in the export layout, every field as text; the user
    comes from the folder name and empty fields read as ''."""
    reader = (
        spark.read.schema(READ_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .option("inputBufferSize", READ_BUFFER)
    )
    # Spark lists the folders here, by default in 10,000 tasks, which take longer than the listing.
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return reader.csv(path)
    finally:
        spark.conf.set(_LISTING_TASKS, before)
