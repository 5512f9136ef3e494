"""Reader of the order feed delivered as delimited text files.

Each file has a header line and one ';'-separated line per order line, in
the declared column order; null is an empty field. Lines are read as text and
typed with `try_cast`-style parsing, so a malformed line never fails the job: it
goes to a quarantine table with its file, line number and raw text.

Large files are read in splits by several tasks. A split knows its lines by
their place in it only, so each one is summed up in a row with its number of
lines and its malformed ones; adding up the lines of the splits before it in the
file gives exact line numbers. Well-formed lines need no number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medbuy.schemas import PURCHASE_ORDERS

FEED_COLUMNS = [f.name for f in PURCHASE_ORDERS.fields]


def _typed(fields):
    """Typed columns and a flag for each field that is present but unparsable."""
    out, bad = [], []
    for i, f in enumerate(PURCHASE_ORDERS.fields):
        raw = F.get(fields, i)
        text = F.when(raw != "", raw)
        type_name = f.dataType.simpleString()
        if type_name == "string":
            out.append(text.alias(f.name))
            continue
        if type_name == "date":
            value = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
        elif type_name == "timestamp_ntz":
            value = text.try_cast("timestamp_ntz")
        else:
            value = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(f.dataType))
        out.append(value.alias(f.name))
        bad.append(text.isNotNull() & value.isNull())
    return out, bad


def parse_feed_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Add the typed columns and `malformed` to text lines in a `raw` column.

    A line is malformed when it has the wrong number of fields, as blank lines
    do, or a numeric, date or time field that does not parse.
    """
    fields = F.split(F.col("raw"), sep, -1)
    typed, bad = _typed(fields)
    malformed = F.size(fields) != len(FEED_COLUMNS)
    for b in bad:
        malformed = malformed | F.coalesce(b, F.lit(False))
    return lines.select(*lines.columns, malformed.alias("malformed"), *typed)


def read_order_feed(spark: SparkSession, folder: str, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Read the feed files in `folder` into (typed order lines, quarantined lines).

    The quarantine has `src_file`, `line_no` (from 1, the header's) and `raw`. A
    first line that does not name the declared columns is quarantined too.
    """
    text = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", "\r$", "").alias("raw"),
    )
    lines = parse_feed_lines(text, sep)
    splits = lines.groupBy("path", "split").agg(
        F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"), F.collect_list(F.when(F.col("malformed"), F.struct("place", "raw"))).alias("bad")
    )
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    numbered = splits.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0))).select("path", "before", "first", F.explode("bad").alias("line"))
    quarantine = numbered.select(
        F.element_at(F.split("path", "/"), -1).alias("src_file"), (F.col("before") + F.col("line.place") - F.col("first") + 1).alias("line_no"), "line.raw"
    ).where((F.col("line_no") > 1) | (F.col("raw") != sep.join(FEED_COLUMNS)))
    return lines.where(~F.col("malformed")).select(*FEED_COLUMNS), quarantine


def write_order_feed(spark: SparkSession, folder: str, table_path: str, quarantine_path: str, sep: str = ";") -> None:
    """Read the feed files in `folder` and write the typed feed and the quarantine as new Parquet tables."""
    good, quarantine = read_order_feed(spark, folder, sep)
    good.write.parquet(table_path)
    quarantine.write.parquet(quarantine_path)
