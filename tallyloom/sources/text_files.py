"""Read input text files as rows of ``(file_name, line_no, line_text)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.session import materialize
from tallyloom.sources.tables import read_table

LINE_KEY = ("file_name", "line_no")
LINE_COLUMNS = (*LINE_KEY, "line_text")


def read_feed(
    spark: SparkSession,
    input_dir: str,
    feed: str,
    folder: str | None = None,
    table: str = "inbox_lines",
) -> DataFrame:
    """Read a feed's lines from the files in ``folder`` if given, otherwise from the input ``table``.

    In both cases ``file_name`` is ``<feed>/<name>``, the format feeds use to reference each other's files.
    """
    if folder:
        return read_lines(spark, folder).withColumn(
            "file_name", F.concat(F.lit(f"{feed}/"), "file_name")
        )
    return (
        read_table(spark, input_dir, table)
        .filter(F.col("feed") == feed)
        .select(*LINE_COLUMNS)
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the UTF-8 files directly inside ``folder``, numbered from 1 within each file.

    Large files are split into blocks. Lines are numbered within each block and then offset by the
    line counts of the preceding blocks, so no task has to read a whole file.
    """
    raw_df = spark.read.text(str(folder)).select(
        _decode_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(raw_df, "lines")
    blocks_df = lines_df.groupBy("file_name", "block_start").agg(
        F.count("*").alias("line_count"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = blocks_df.select(
        "file_name", "block_start", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return join_lookup(
        lines_df,
        materialize(offsets_df, "blocks"),
        ["file_name", "block_start"],
        "inner",
    ).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as one ``(file_name, document)`` row. Intended for small multiline files."""
    files_df = spark.read.text(str(folder), wholetext=True)
    return files_df.select(
        _decode_file_name().alias("file_name"), F.col("value").alias("document")
    )


def _decode_file_name() -> Column:
    # Spark percent-encodes the file name but leaves "+" unescaped, which url_decode would turn into a space.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
