"""Landing files: header CSV, JSON in either layout, and the tolerant order CSV loader.

Every reader adds ``_source_file``, the file's path below the landing root,
taken from Spark's ``_metadata`` column, and ``_file_time``, the file's
modification (arrival) time, which the loaders use as the load time: a
re-run of the same files then stamps the same times.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.functions import ISO_DATETIME_PATTERN, parse_iso_timestamp
from salesmart.schemas import ORDER_FILE_SCHEMA

_EPOCH = dt.datetime(1970, 1, 1)

# Header line of every order CSV file, in column order.
ORDER_CSV_HEADER = ",".join(f.name for f in ORDER_FILE_SCHEMA.fields)

# One CSV field followed by its comma: a double-quoted field ("" is an
# escaped quote inside it) or an unquoted run without commas.  The possessive
# quantifiers keep the matcher from recursing, so a field may have any length.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'
# One flat JSON object of a damaged array.  A broken one ends where the next begins, or with the file.
JSON_OBJECT_PATTERN = r'\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+(?:"|\z))*+(?:\}|(?=\{)|\z)'
BROKEN_RECORD = "_broken_record"
INT_PATTERN = r"^[+-]?\d+$"
DOUBLE_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


# Scheme and authority of a file's URI, such as "file:", "hdfs://" or "s3a://bucket".
URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_path(file_path: Column, root: str) -> Column:
    """A file's path below ``root``, given the file's encoded URI and the root as a URI or plain path."""
    base = re.sub(URI_PREFIX, "", root).rstrip("/") + "/"
    # In a URI's path a plus sign stands for itself, but url_decode reads it as a space.
    path = F.url_decode(F.replace(F.regexp_replace(file_path, URI_PREFIX, ""), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.instr(path, base) + len(base), 1 << 30)


def file_time(modified: Column) -> Column:
    """A file's modification time as a zone-free UTC timestamp, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(modified),
                           F.lit(_EPOCH).cast("timestamp_ntz"))


def with_file_columns(df: DataFrame, root: str) -> DataFrame:
    return df.withColumn("_source_file", relative_path(F.col("_metadata.file_path"), root)) \
             .withColumn("_file_time", file_time(F.col("_metadata.file_modification_time")))


def read_csv(spark: SparkSession, path: str, schema: StructType, root: str | None = None,
             recursive: bool = True) -> DataFrame:
    """Header CSV with a fixed schema; an unparsable field is NULL and its row stays.

    Fields may be double-quoted with ``""`` for a quote; empty fields are
    NULL; a short line gets NULL trailing columns; extra fields are ignored.
    """
    df = (spark.read.schema(schema).option("header", True).option("escape", '"')
          .option("mode", "PERMISSIVE").option("recursiveFileLookup", recursive).csv(path))
    return with_file_columns(df, root or path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None, root: str | None = None,
              layout: str = "auto", recursive: bool = True) -> DataFrame:
    """The intact records of JSON files; :func:`parse_json_records` also gives the broken ones.

    Fields are matched by name, in any order.  Without a ``schema`` the files'
    own fields are found first, over every record, and read as text.
    """
    records = json_records(spark, path, root, layout, recursive)
    if schema is None:
        schema = StructType([StructField(name, StringType()) for name in json_fields(records)])
    return parse_json_records(records, schema).where(F.col(BROKEN_RECORD).isNull()).drop(BROKEN_RECORD)


def json_records(spark: SparkSession, path: str, root: str | None = None, layout: str = "auto",
                 recursive: bool = True) -> DataFrame:
    """The text of every record (``record``) with its file's columns.

    ``lines`` reads JSON Lines, one record a line, and splits large files
    between tasks.  ``auto`` and ``array`` read each file whole and take it as
    an array if it starts with a bracket, so one folder may mix both layouts.
    """
    reader = spark.read.option("recursiveFileLookup", recursive)
    return records_of_text(with_file_columns(json_text(reader, layout).load(path), root or path), layout)


def json_text(reader, layout: str):
    """A batch or stream reader for the text that :func:`records_of_text` cuts into records."""
    whole = layout != "lines"
    return reader.format("text").option("wholetext", whole).option("lineSep", "\n")


def records_of_text(text: DataFrame, layout: str = "auto") -> DataFrame:
    """Cut lines or whole files (``value``) into the text of their records."""
    if layout == "lines":
        pieces = F.array("value")
    else:
        # An array that was cut short can't be parsed; its records are then found by their braces.
        objects = F.coalesce(F.from_json("value", "array<string>"),
                             F.regexp_extract_all("value", F.lit(JSON_OBJECT_PATTERN), 0))
        pieces = F.when(F.col("value").rlike(r"\A\s*\["), objects).otherwise(F.split("value", "\n"))
    records = text.select(F.explode(pieces).alias("record"), "_source_file", "_file_time")
    return records.where(~F.col("record").rlike(r"\A\s*\z"))


def json_fields(records: DataFrame) -> list[str]:
    """The names of all fields that any record has, in alphabetical order."""
    names = records.select(F.explode(F.json_object_keys("record")).alias("name")).distinct()
    return sorted(row["name"] for row in names.collect())


def parse_json_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Records as columns of ``schema``; one that can't be parsed has its text in ``_broken_record``.

    Values are read as text first, so a value of another type costs its own
    field, which becomes NULL, and not the record.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(BROKEN_RECORD, StringType())])
    parsed = records.select(
        F.from_json("record", text, {"columnNameOfCorruptRecord": BROKEN_RECORD}).alias("r"), "record", "_source_file", "_file_time")
    # Text that is no object at all, such as a bare number, gives NULL or no field.
    is_object = F.col("record").rlike(r"\A\s*\{")
    broken = F.when(F.col("r").isNull() | ~is_object, F.col("record")).otherwise(F.col(f"r.{BROKEN_RECORD}"))
    return parsed.select(*[F.col("r").getField(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields],
                         broken.alias(BROKEN_RECORD), "_source_file", "_file_time")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def split_csv_line(line: Column) -> Column:
    """The fields of one CSV line as an array of text (NULL for empty fields)."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def csv_lines(spark: SparkSession, path: str, root: str | None = None,
              recursive: bool = True) -> DataFrame:
    """Every line of every CSV file; large files are split between tasks."""
    text = spark.read.format("text").option("recursiveFileLookup", recursive).option("lineSep", "\n").load(path)
    return lines_of_text(with_file_columns(text, root or path))


def lines_of_text(text: DataFrame) -> DataFrame:
    """Lines (``value``) without the carriage return that some files end them with."""
    return text.select("_source_file", "_file_time", F.regexp_replace("value", "\r$", "").alias("line"))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Classify data lines of order CSV files and type the accepted ones.

    Input: ``_source_file``, ``_file_time``, ``line``.  Blank lines and
    headers are skipped; a header is known by its first field, so lines can be
    read in any order.  Output adds ``reason``: NULL for an accepted line,
    else ``field_count``, ``missing_order_id`` or ``bad_value`` (the first
    that applies), and the typed fields.
    """
    fields = lines.filter(F.col("line") != "").withColumn("__f", split_csv_line(F.col("line")))
    header = F.get(F.col("__f"), 0).eqNullSafe(F.lit(ORDER_FILE_SCHEMA.fields[0].name))
    fields = fields.filter(~header)
    f = [F.get(F.col("__f"), i) for i in range(len(ORDER_FILE_SCHEMA.fields))]
    n = F.size("__f")
    typed = {
        "order_date": parse_iso_timestamp(f[3]),
        "quantity": F.when(f[4].rlike(INT_PATTERN), f[4].try_cast("int")),
        "unit_price": F.when(f[5].rlike(DOUBLE_PATTERN), f[5].try_cast("double")),
        "discount_pct": F.when(f[6].rlike(DOUBLE_PATTERN), f[6].try_cast("double")),
        "revenue": F.when(f[7].rlike(DOUBLE_PATTERN), f[7].try_cast("double")),
    }
    idx = {name: i for i, name in enumerate(f.name for f in ORDER_FILE_SCHEMA.fields)}
    bad = F.lit(False)
    for name, value in typed.items():
        bad = bad | (f[idx[name]].isNotNull() & value.isNull())
    reason = (F.when(n != len(ORDER_FILE_SCHEMA.fields), F.lit("field_count"))
              .when(f[0].isNull(), F.lit("missing_order_id"))
              .when(bad, F.lit("bad_value")))
    cols = [typed.get(fld.name, f[i]).alias(fld.name)
            for i, fld in enumerate(ORDER_FILE_SCHEMA.fields)]
    return fields.select(*cols, F.col("_file_time").alias("_loaded_at"), "_source_file",
                         "line", reason.alias("reason"))


def tolerant_order_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order CSV lines into (accepted typed rows, rejected lines with a reason)."""
    return split_order_lines(parse_order_lines(lines))


def split_order_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected lines of :func:`parse_order_lines`."""
    accepted = parsed.filter(F.col("reason").isNull()).drop("line", "reason")
    rejected = parsed.filter(F.col("reason").isNotNull()).select(
        F.col("_source_file").alias("file_name"), "line", "reason")
    return accepted, rejected


def count_records(df: DataFrame, feed: str) -> DataFrame:
    """Records per source file of one feed."""
    return df.groupBy("_source_file").agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(feed).alias("feed"), F.col("_source_file").alias("source_file"), "records")


__all__ = ["BROKEN_RECORD", "CSV_FIELD_PATTERN", "ISO_DATETIME_PATTERN", "ORDER_CSV_HEADER", "count_records",
           "csv_lines", "file_time", "json_fields", "json_records", "parse_json_records", "parse_order_lines",
           "read_csv", "read_json", "relative_path", "split_csv_line", "tolerant_order_load"]
