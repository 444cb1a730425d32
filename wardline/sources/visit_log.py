"""Reading visit-log CSV exports with a declared schema, keeping file name and row number.

Files stay splittable although cells may hold line breaks: a line begins a record exactly
if an even number of quotes stands before it in its file. Every split counts its own quotes
and, for either state it may begin in, its records; running sums over one row per split
then give each split its state and first row number. Only records of several lines are
gathered, so no file is ever read by one task.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Columns of the visit-log export, in file order.
VISIT_LOG_SCHEMA = StructType([
    StructField("last_name", StringType()),
    StructField("first_name", StringType()),
    StructField("middle_name", StringType()),
    StructField("birth_year", IntegerType()),
    StructField("mkab_number", StringType()),
    StructField("tap_date", StringType()),
])


def relative_name(path: Column, root: str, encoded: bool) -> Column:
    """A file's path below ``root``, as landed file names are recorded.

    Only the path part of ``root`` is matched, so ``file:/x`` and ``file:///x`` agree.
    ``encoded`` tells whether ``path`` is URI-encoded; a plus sign is always itself.
    """
    root_path = urlparse(root).path if "://" in root or root.startswith("file:") else root
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))) if encoded else path
    return F.regexp_extract(plain, re.escape(root_path.rstrip("/")) + "/(.*)$", 1)


def csv_records(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """``path, mtime, record`` (from 1, in file order) and ``text`` of every CSV record, blank ones included."""
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root)
        .select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("mtime"), F.monotonically_increasing_id().alias("at"), "value",
        )
    )
    before = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("path", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = raw.withColumn("quotes", quotes).withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    splits = (
        lines.groupBy("path", "block")
        .agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("if_even"), F.count_if(F.col("odd") == 1).alias("if_odd"))
        .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
        .withColumn("records", F.when(F.col("inside") == 0, F.col("if_even")).otherwise(F.col("if_odd")))
        .select("path", "block", "inside", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("first"))
    )
    begins = F.col("odd") == F.col("inside")
    placed = (
        lines.join(splits, ["path", "block"])
        .withColumn("record", F.col("first") + F.count_if(begins).over(so_far))
        .withColumn("whole", begins & (F.col("quotes") % 2 == 0))
    )
    joined = placed.where(~F.col("whole")).groupBy("path", "mtime", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("lines")
    )
    return placed.where("whole").select("path", "mtime", "record", F.col("value").alias("text")).unionByName(
        joined.select("path", "mtime", "record", F.array_join("lines.value", "\n").alias("text"))
    )


def scan_csv_exports(spark: SparkSession, root: str, schema: StructType = VISIT_LOG_SCHEMA,
                     pattern: str = "*.csv") -> DataFrame:
    """Typed rows of every CSV export under ``root`` with ``file_name``, ``row_no``, ``exported_at``.

    ``row_no`` counts the records below the header, blank ones too, but those without any
    value give no row. Empty text is null. A file whose header lacks a column of the schema
    in its place is an error that names both. ``exported_at`` is the file's modification
    time, the moment the export was written.
    """
    names = schema.fieldNames()
    # A quote inside a quoted cell is doubled. Every record gets a buffer of its own, by default of a million characters.
    options = {"escape": '"', "inputBufferSize": "1024"}
    text = F.regexp_replace("text", "^\ufeff|\r$", "")
    header = F.from_csv(text, ", ".join(f"`{n}` string" for n in names), options)
    missing = F.concat_ws(", ", *[F.when(~F.trim(header[n]).eqNullSafe(n), n) for n in names])
    fault = F.raise_error(F.concat("path", F.lit(" has no column "), missing)).cast("boolean")
    is_row = F.when(F.col("record") > 1, True).when(missing == "", False).otherwise(fault)
    cells = csv_records(spark, root, pattern).where(is_row).select(
        "path", "mtime", "record", F.from_csv(text, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields), options).alias("cells")
    )
    values = {f.name: F.nullif(F.col(f"cells.{f.name}"), F.lit("")) if isinstance(f.dataType, StringType) else F.col(f"cells.{f.name}")
              for f in schema.fields}
    return cells.where(reduce(or_, [v.isNotNull() for v in values.values()])).select(
        relative_name(F.col("path"), root, encoded=True).alias("file_name"),
        (F.col("record") - 1).alias("row_no"),
        F.col("mtime").cast("timestamp_ntz").alias("exported_at"),
        *[value.alias(name) for name, value in values.items()],
    )


def visit_log_scan(spark: SparkSession, root: str) -> DataFrame:
    """The visit-log exports under ``root`` as typed rows."""
    return scan_csv_exports(spark, root, VISIT_LOG_SCHEMA)
