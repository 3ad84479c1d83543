"""CSV ingestion and copy-on-write table output."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.operators.positions import global_position
from pantry.sources.csv_lines import csv_record_texts

_LINE = "_line"
# A field and what ends it: a quoted field holds quotes only in pairs, any other field holds none.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^",\n]*?))(,|\r?\n|\Z)')


def load_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, null_value: str | None = None
) -> DataFrame:
    """Read a header CSV as text, with column names lower-cased.

    Every column is read as a string (no schema inference, so a dirty value
    can never change a column's type or fail the scan); conversion and
    quarantine are the loader's job (see ``pantry.plans.loads``). Empty
    fields read as NULL, as spreadsheet exports mean them; a file that
    marks NULL explicitly passes its marker as ``null_value`` and then
    empty fields read as ''. When
    ``columns`` is given the header must name exactly those columns,
    in any case.

    Large files are read by many tasks, also where quoted fields hold line
    breaks. Only files with stray quotes are read by one task each.
    """
    return _read_csv(spark, path, columns, null_value).drop(_LINE)


def _read_csv(spark: SparkSession, path: str, columns: list[str] | None, null_value: str | None) -> DataFrame:
    """The text columns, and ``_LINE``: a number that rises along each file."""
    options = {"header": "true", "inferSchema": "false", "mode": "PERMISSIVE", "multiLine": "true", "escape": '"'}
    if null_value is not None:
        options["nullValue"] = null_value
    raw = spark.read.options(**options).csv(path)
    names = [c.strip().lower() for c in raw.columns]
    if columns is not None and sorted(names) != sorted(columns):
        raise ValueError(f"{path}: header {names} does not match {columns}")
    records = csv_record_texts(spark, path)
    if records is None:
        fields = raw.toDF(*names).withColumn(_LINE, F.monotonically_increasing_id())
    else:
        schema = ", ".join(f"_{i} string" for i in range(len(names)))
        parsed = records.select(F.col("at").alias(_LINE), F.from_csv("text", schema, {k: v for k, v in options.items() if k != "header"}).alias("_fields"))
        fields = parsed.select(_LINE, *[F.col(f"_fields._{i}").alias(name) for i, name in enumerate(names)])
    return fields.select(_LINE, *[F.col(c).cast(T.StringType()) for c in (columns or names)])


def upload_from_csv(
    spark: SparkSession, path: str, schema: T.StructType, null_value: str | None = None
) -> DataFrame:
    """A CSV upload shaped like an upload table: text columns, typed line numbers.

    Header names are matched case-insensitively to ``schema``. A file
    without the line number column (the first, ``upload_line``) gets numbers
    in file order: from 1 without gaps, and the same whenever the same
    files are read.
    """
    line, *rest = schema.fields
    text = _read_csv(spark, path, None, null_value)
    text = text if line.name in text.columns else global_position(text, [F.col(_LINE)], line.name)
    text = text.drop(_LINE)
    if sorted(text.columns) != sorted(schema.fieldNames()):
        raise ValueError(f"{path}: header {text.columns} does not match {schema.fieldNames()}")
    return text.select(*[_typed(f).alias(f.name) for f in [line, *rest]])


def _typed(field: T.StructField) -> Column:
    """Text as the field's type; a list's texts are separated by commas."""
    if isinstance(field.dataType, T.ArrayType):
        return F.transform(F.split(field.name, ","), lambda text: F.trim(text))
    return F.col(field.name).cast(field.dataType)


def batch_from_file(spark: SparkSession, file: str, schema: T.StructType) -> DataFrame:
    """An upload or a batch of changes from a Parquet file, or from a CSV file if its name ends in .csv."""
    if file.lower().endswith(".csv"):
        return upload_from_csv(spark, file, schema)
    return spark.read.schema(schema).parquet(file)


def publish_folder(spark: SparkSession, made: str, target: str) -> None:
    """Give the finished folder ``made`` its public name ``target``, in one step; an existing folder is never replaced.

    A rename is a single step on HDFS and on local disks. Object stores copy file
    by file: there, point readers at the folder only when the job has ended.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(made).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path(target)) or not fs.rename(path(made), path(target)):
        raise FileExistsError(f"{target} exists already or can't be written; the new tables are in {made}")


def split_csv(content: str) -> list[list[str | None]] | None:
    """The records of a CSV text, without empty lines; None if a quote is stray or never closed.

    Lines end in LF or CRLF. Empty fields are None, quoted or not; other text stays exact.
    """
    records: list[list[str | None]] = []
    fields: list[str | None] = []
    at = 0
    while at < len(content) or fields:
        found = _FIELD.match(content, at)
        if found is None:
            return None
        quoted, plain, end = found.groups()
        at = found.end()
        if not fields and plain == "" and end != ",":
            continue  # an empty line
        fields.append((plain if quoted is None else quoted.replace('""', '"')) or None)
        if end != ",":
            records.append(fields)
            fields = []
    return records


def csv_records(files: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """(file_id, record_no, table_name, row_values, fault) of CSV texts (file_id, table_name, content).

    ``columns`` names the columns of each table; files of other tables are
    left out. record_no counts the records after the header from 1, and
    row_values are a record's fields in the order of ``columns``. A record
    with more or fewer fields than the header has the fault bad_record and
    no row_values. A file with other columns or a misplaced quote gives one
    row, with record_no 0 and the fault bad_file.
    """
    names = ["file_id", "record_no", "table_name", "row_values", "fault"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.string()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, table, content in zip(*(batch.column(i) for i in range(3))):
                header, *records = split_csv(content.as_py() or "") or [[]]
                header = [(name or "").lower() for name in header]
                wanted = columns[table.as_py()]
                if sorted(header) == sorted(wanted):
                    order = [header.index(name) for name in wanted]
                    values = [[r[i] for i in order] if len(r) == len(header) else None for r in records]
                    faults = ["bad_record" if v is None else None for v in values]
                    numbers = range(1, len(records) + 1)
                else:
                    values, faults, numbers = [None], ["bad_file"], [0]
                rows = [[file_id.as_py()] * len(values), numbers, [table.as_py()] * len(values), values, faults]
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(rows, types)], names=names)

    known = files.where(F.col("table_name").isin(*columns)).select("file_id", "table_name", "content")
    return known.mapInArrow(parse, "file_id long, record_no long, table_name string, row_values array<string>, fault string")


# Few enough rows for tasks that hold all rows of a file in memory, at some hundred bytes each.
ROWS_PER_SMALL_FILE = 250_000


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a fresh read of it.

    The default mode refuses an existing folder: a job never overwrites the
    table it is reading; it writes a new version beside it and the caller
    switches readers over. Reading back cuts the lineage, so later steps
    (and a retry after a lost executor) start from the stored files.

    Spark gives a task whole row groups, which can hold millions of rows where
    these compress well. With ``rows_per_file`` a task that reads the table gets a few times
    that many rows at most, however large the table is.
    """
    df.write.mode(mode).options(**({"maxRecordsPerFile": rows_per_file} if rows_per_file else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
