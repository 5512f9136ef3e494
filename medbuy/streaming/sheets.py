"""Streaming ingest of price-sheet exports as they land in a folder.

The file source records every file it has read in the checkpoint, and the
Parquet sink commits each batch once, so a file is never ingested twice even
when the job stops in the middle of a batch.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medbuy.sources.price_sheets import parse_sheet_files
from medbuy.streaming.feed import _run

STREAM_COLUMNS = ["src_file", "src_row", "substance", "cnpj", "ean", "product", "ggrem_code", "pmc_17"]


def price_sheet_stream_query(
    spark: SparkSession, folder: str, out_path: str, checkpoint: str,
    header_row: int = 41, sep: str = ";", available_now: bool = True,
) -> StreamingQuery:
    """Append the rows of each newly landed export to the Parquet table at `out_path`."""
    files = (
        spark.readStream.format("text").option("wholetext", "true").option("maxFilesPerTrigger", 1)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    rows = parse_sheet_files(files, header_row, sep).select(*STREAM_COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_path)
    return _run(writer.outputMode("append"), available_now)
