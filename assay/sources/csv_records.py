"""Records of CSV files whose quoted fields hold line breaks, read by many tasks per file.

A reader that starts in the middle of a file can't see whether it is inside a quoted field. The
quote marks before it tell: their number is odd inside, even outside. So one pass counts quote
marks per piece of a file, sums over the earlier pieces give the state at each piece's start, and
a second pass puts the lines of each record together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a piece of text is: a whole record, or the end, the start or the middle of one that spans pieces.
WHOLE, END, START, MIDDLE = range(4)
COLUMNS = "record string, path string, start long, kind int"


def csv_header(spark: SparkSession, path: str) -> tuple[list[str], bool]:
    """Column names of the export at ``path``, and whether its lines end in a carriage return."""
    names = spark.read.options(header=True, escape='"', lineSep="\n").csv(path).columns
    ends = bool(names) and names[-1].endswith("\r")
    return ([*names[:-1], names[-1].removesuffix("\r")] if ends else names), ends


def pieces_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The pieces (``path``, ``start``) whose first line continues a quoted field.

    There is one piece per scan task; only those that start inside a field come back.
    """
    marks = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("path", "start").agg(F.sum(marks).alias("marks")).withColumn("before", F.sum("marks").over(before))
    return {(r["path"], r["start"]) for r in counts.where("before % 2 = 1").select("path", "start").collect()}


def join_lines(batches: Iterable[pa.RecordBatch], inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Put lines (``value``, ``path``, ``start``, in file order) together to records; drop each file's first one."""
    piece, held, within, first = None, None, False, True

    def batch(records: pa.Array, kinds: np.ndarray) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_arrays([records.cast(pa.string()), pa.array([piece[0]] * n, pa.string()), pa.array([piece[1]] * n, pa.int64()), pa.array(kinds, pa.int32())],
                                          ["record", "path", "start", "kind"])

    def rest() -> Iterator[pa.RecordBatch]:
        """What the piece ends with, if a record goes on in the next one."""
        if held is not None and len(held):
            yield batch(_joined(held, np.array([len(held)])), np.array([MIDDLE if within else START]))

    for lines in batches:
        values, paths, starts = lines.column("value"), lines.column("path").dictionary_encode(), lines.column("start").to_numpy()
        codes = paths.indices.to_numpy()
        bounds = [0, *(np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0)) + 1).tolist(), len(values)]
        for a, b in zip(bounds, bounds[1:]):
            if a == b:
                continue
            now = (paths[a].as_py(), int(starts[a]))
            if now != piece:
                yield from rest()
                piece, held, within, first = now, values.slice(a, 0), now in inside, now[1] == 0
            held = pa.concat_arrays([held, values.slice(a, b - a)])
            odd = pc.count_substring(held, '"').to_numpy() & 1
            ends = np.flatnonzero((np.cumsum(odd) + within) % 2 == 0) + 1
            if len(ends):
                records, kinds = _joined(held, ends), np.zeros(len(ends), np.int32)
                kinds[0] = END if within else WHOLE
                held, within = held.slice(ends[-1]), False
                yield batch(records.slice(int(first)), kinds[int(first):])
                first = False
    yield from rest()


def _joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
    """The lines up to each of ``ends``, joined by line breaks."""
    if len(ends) == ends[-1]:
        return lines.slice(0, len(ends))
    groups = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), lines.slice(0, int(ends[-1])).cast(pa.string()))
    return pc.binary_join(groups, "\n")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Column ``record`` with the text of every record of the CSV export at ``path``, without headers.

    ``path`` is a file or a folder of part files, each with a header. Quote marks inside quoted
    fields are doubled; a quote mark in an unquoted field is a fault of the file and may join
    records. Blank lines are no records.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    inside = pieces_inside_quotes(lines)
    parts = lines.mapInArrow(lambda batches: join_lines(batches, inside), COLUMNS)
    records = parts.where(F.col("kind") == WHOLE).select("record")
    if inside:
        started = F.sum((F.col("kind") == START).cast("int")).over(Window.partitionBy("path").orderBy("start", "kind"))
        spanning = (parts.where(F.col("kind") != WHOLE).withColumn("number", started).groupBy("path", "number")
                    .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "record"))).alias("parts")))
        records = records.unionAll(spanning.select(F.array_join(F.col("parts.record"), "\n")))
    return records.where(~F.col("record").isin("", "\r"))


def parse_records(records: DataFrame, schema: T.StructType, returns: bool, **options: str) -> DataFrame:
    """The fields of ``records`` by ``schema``; ``returns`` tells that lines end in a carriage return."""
    record = F.regexp_replace("record", "\r$", "") if returns else F.col("record")
    options = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1", "lineSep": "\n", **options}
    return records.select(F.from_csv(record, schema.toDDL(), options).alias("r")).select("r.*")
