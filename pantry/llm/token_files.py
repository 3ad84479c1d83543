"""Documents in flat token files that have no index, found by their separators.

A token file is nothing but token ids of a fixed width, one document after
the other, each ended by a separator id. The files are cut into blocks, and
each block is searched at once, as an array. A document that runs over the
edge of a block, or of a file, is stitched together by a prefix scan: a
running sum of the blocks' lengths and a running maximum of the last
separator seen give every block the place where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantry.session import session_with

BLOCK_TOKENS = 1 << 20


def _search(separator: int, width: int, block_tokens: int):
    kind = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file"), batch.column("content")):
                tokens = np.frombuffer(content.as_buffer(), kind, len(content.as_buffer()) // width)
                for block, start in enumerate(range(0, max(len(tokens), 1), block_tokens)):
                    part = tokens[start : start + block_tokens]
                    ends = np.flatnonzero(part == separator)
                    yield pa.record_batch(
                        [pa.array([name.as_py()]), pa.array([block], pa.int64()), pa.array([len(part)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                        names=["file", "block", "n", "ends"],
                    )

    return run


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document: file and number of its separator, start and n_tokens.

    ``files`` has a name (file) and bytes (content) for each piece of the
    token stream, whose order is that of the names. number counts the
    separators of a file from 0, start is the token's place in the whole
    stream, and n_tokens leaves the separator out. Tokens after the last
    separator are a document with a null number. Two separators in a row
    enclose an empty document; an empty stream has none.
    """
    blocks = files.select("file", "content").mapInArrow(_search(separator, width, block_tokens), "file string, block long, n long, ends array<bigint>")
    blocks = blocks.checkpoint(eager=True)
    sizes = blocks.select("file", "block", "n", F.size("ends").alias("found"), F.array_max("ends").alias("last"))

    # The scan runs over files first, then over the blocks of each file.
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = sizes.withColumn("_base", F.coalesce(F.sum("n").over(in_file), F.lit(0))).select(
        "file", "block", "n", "_base",
        F.coalesce(F.sum("found").over(in_file), F.lit(0)).alias("_number"),
        (F.col("_base") + F.col("last")).alias("last"),
    )
    totals = in_file.groupBy("file").agg(F.sum("n").alias("_n"), F.max("last").alias("_last"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    totals = totals.withColumn("_before", F.max(F.col("_offset") + F.col("_last")).over(earlier)).select("file", "_offset", "_before")
    placed = in_file.join(totals, "file")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        "file", "block", "_number", (F.col("_offset") + F.col("_base")).alias("_start"),
        F.coalesce(F.max(F.col("_offset") + F.col("last")).over(before), "_before", F.lit(-1)).alias("_previous"),
    )
    stitched = blocks.join(placed, ["file", "block"])
    ended = stitched.select("file", "_number", "_start", "_previous", "ends", F.posexplode("ends").alias("_i", "_end")).select(
        "file",
        (F.col("_number") + F.col("_i")).alias("number"),
        F.when(F.col("_i") > 0, F.col("_start") + F.try_element_at("ends", F.greatest("_i", F.lit(1)))).otherwise(F.col("_previous")).alias("_after"),
        (F.col("_start") + F.col("_end")).alias("_end"),
    )
    documents = ended.select("file", "number", (F.col("_after") + 1).alias("start"), (F.col("_end") - F.col("_after") - 1).alias("n_tokens"))
    whole = stitched.agg(
        F.max("file").alias("file"), F.max(F.col("_start") + F.col("n")).alias("_n"),
        F.max(F.coalesce(F.col("_start") + F.array_max("ends"), "_previous")).alias("_last"),
    )
    rest = whole.where("_n > _last + 1").select("file", F.lit(None).cast("long").alias("number"), (F.col("_last") + 1).alias("start"), (F.col("_n") - F.col("_last") - 1).alias("n_tokens"))
    return documents.unionByName(rest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as (file, content), by name.

    A task holds one whole file at a time, so write a long stream as many files; none may reach 2 GB.
    """
    one_by_one = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    files = one_by_one.read.format("binaryFile").load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
