"""The records of large CSV files, each file read by as many tasks as its size asks for.

A quoted field may hold line breaks, so a task that starts in the middle of
a file can't tell by itself whether its first line break ends a record. A
first scan counts the quotes of each split. Summed up over the splits before
it, they tell for every split whether it starts inside quotes. The second
scan then cuts its lines into records on its own. Only records that cross
the border of a split are put together afterwards: two pieces a split at
most, however large the files are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_WHOLE, _REST, _START = 0, 1, 2  # a record; the rest of one from an earlier split; the start of one that goes on
_NAMES = ["at", "chunk", "kind", "header", "text"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, its split and a number that rises along the file."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), "value"
    )


def _splits(lines: DataFrame) -> DataFrame:
    """One row for each split: does it start inside quotes, and where is the first line with text at the start of its file?"""
    has_text = ~F.col("value").isin("", "\r")
    counted = lines.groupBy("file", "block").agg(
        F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"),
        F.min(F.when(has_text, F.col("at"))).alias("_first"),
    )
    along = Window.partitionBy("file").orderBy("block")
    before = F.coalesce(F.sum("_quotes").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counted.select(
        "file",
        "block",
        (before % 2).cast("int").alias("inside"),
        F.min("_first").over(Window.partitionBy("file")).alias("header_at"),
        (F.sum("_quotes").over(Window.partitionBy("file")) % 2 == 1).alias("unpaired"),
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (file, block, at, value, inside, header) in order to records and pieces of records."""
    place: tuple | None = None
    inside = 0
    open_lines: list[str] = []
    opened = (0, _REST, False)  # of the open record: its first line's number, kind and whether it is the header
    rows: list[tuple] = []

    def close(complete: bool) -> None:
        at, kind, header = opened
        if open_lines:
            rows.append((at, place, kind if kind == _REST or complete else _START, header, "\n".join(open_lines)))
        open_lines.clear()

    for batch in batches:
        file, block, value = (batch.column(n) for n in ("file", "block", "value"))
        at, header = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("at", "header"))
        blocks = block.to_numpy()
        files = file.dictionary_encode().indices.to_numpy()
        changes = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
        for low, high in zip([0, *changes], [*changes, batch.num_rows]):
            if low == high:
                continue
            here = (file[low].as_py(), int(blocks[low]))
            if here != place:
                close(False)
                place, inside = here, batch.column("inside")[low].as_py()
                opened = (int(at[low]), _REST, False)
            odd = pc.count_substring(value.slice(low, high - low), '"').to_numpy(zero_copy_only=False) % 2
            after = (inside + np.cumsum(odd)) % 2
            before = (after + odd) % 2
            inside = int(after[-1])
            alone = np.flatnonzero((before == 0) & (after == 0)) + low
            for i in np.flatnonzero(before | after):
                if not before[i]:
                    opened = (int(at[low + i]), _WHOLE, bool(header[low + i]))
                open_lines.append(value[low + i].as_py())
                if not after[i]:
                    close(True)
            whole = pa.array(alone)
            n = len(alone)
            yield pa.record_batch(
                [pa.array(at[alone]), pa.nulls(n, pa.string()), pa.array(np.zeros(n, np.int32)), pa.array(header[alone], pa.bool_()), value.take(whole)], names=_NAMES
            )
            yield _batch(rows)
            rows.clear()
    close(False)
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 5
    columns[1] = [f"{file}\n{block:020d}" for file, block in columns[1]]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.bool_(), pa.string()))], names=_NAMES)


def csv_record_texts(spark: SparkSession, path: str) -> DataFrame | None:
    """(at, text) of every record of the CSV files at ``path`` but the headers; None if quotes don't come in pairs.

    at is unique and rises along each file, with gaps. Quotes inside
    a field are doubled or absent, as CSV writers do it. A file with an odd
    number of quotes has a stray one, which this way of reading can't place.
    """
    lines = _lines(spark, path)
    splits = _splits(lines)
    if not splits.where("unpaired").isEmpty():
        return None
    # One row for each split of the input: small, and sent along so that lines stay in order.
    state = F.broadcast(splits.select("file", "block", "inside", "header_at"))
    known = F.coalesce("inside", F.raise_error(F.lit("the files were split anew between two scans; read them again")).cast("int"))
    placed = lines.join(state, ["file", "block"], "left").select(
        "file", "block", "at", "value", known.alias("inside"), (F.col("at") == F.col("header_at")).alias("header")
    )
    cut = placed.mapInArrow(_cut, "at long, chunk string, kind int, header boolean, text string")
    whole = cut.where(f"kind = {_WHOLE} and not header").select("at", "text")
    pieces = cut.where(f"kind != {_WHOLE}").withColumn("file", F.substring_index("chunk", "\n", 1))
    order = Window.partitionBy("file").orderBy("chunk", "kind")
    numbered = pieces.withColumn("record", F.sum((F.col("kind") == _START).cast("int")).over(order))
    joined = numbered.groupBy("file", "record").agg(
        F.min("at").alias("at"),
        F.max("header").alias("header"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "kind", "text"))), lambda p: p["text"]), "\n").alias("text"),
    )
    records = whole.unionByName(joined.where("not header").select("at", "text"))
    # A carriage return before the line break belongs to the break.
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", "")).where("text != ''")
