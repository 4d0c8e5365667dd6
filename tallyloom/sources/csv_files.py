"""Read and write CSV files, preserving quotes, separators, line breaks, surrounding whitespace and accents."""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.columns import all_of, named

GROUP_FOLDER_COLUMN = "group_folder"

# Multiline CSV files are not splittable and are each read by a single task, so limit their size.
MAX_ROWS_PER_FILE = 2_000_000

# Maps each Python codec to its Spark charset name and a regex matching the characters it cannot encode.
_CHARSETS = {
    "utf-8": ("UTF-8", None),
    "iso8859-1": ("ISO-8859-1", r"[^\x00-\xFF]"),
    "ascii": ("US-ASCII", r"[^\x00-\x7F]"),
}


@dataclass(frozen=True)
class CsvFormat:
    """A CSV format with a header row, where double quotes in quoted fields are escaped by doubling.

    ``charset`` accepts any standard alias of UTF-8, Latin-1 or ASCII. Empty strings are read back as null. With
    ``multiline`` disabled, fields cannot contain line breaks, but large files can be split across tasks.
    """

    separator: str = ","
    charset: str = "utf-8"
    multiline: bool = True

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder, without a row index."""
        self._writer(df).csv(str(folder))

    def write_by_group(self, df: DataFrame, group_column: str, folder: str) -> None:
        """Write one partition folder per value of ``group_column``, including null, in a single pass over ``df``.

        The files retain the group column. Large groups are split across multiple tasks.
        """
        rebalanced = df.withColumn(
            GROUP_FOLDER_COLUMN, build_group_folder_name(named(group_column))
        ).hint("rebalance", GROUP_FOLDER_COLUMN)
        self._writer(rebalanced).partitionBy(GROUP_FOLDER_COLUMN).csv(str(folder))

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read CSV files, matching columns to ``schema`` by position. A malformed record fails the read."""
        reader = spark.read.options(**self._options()).schema(schema)
        return reader.csv(str(folder), mode="FAILFAST")

    def read_inferred(
        self, spark: SparkSession, folder: str, keep_as_text: Sequence[str] = ()
    ) -> DataFrame:
        """Read CSV files with column names from the header and inferred types.

        Use ``keep_as_text`` for columns that look numeric but should stay strings, such as postal codes.
        """
        inferred = spark.read.options(**self._options()).csv(
            str(folder), inferSchema=True
        )
        fields = [
            (
                StructField(field.name, StringType())
                if field.name in keep_as_text
                else field
            )
            for field in inferred.schema
        ]
        return self.read(spark, folder, StructType(fields))

    def read_by_group(
        self, spark: SparkSession, folder: str, schema: StructType
    ) -> DataFrame:
        """Read the output of ``write_by_group``, including the ``group_folder`` partition column."""
        return self.read(
            spark,
            folder,
            StructType(
                [*schema.fields, StructField(GROUP_FOLDER_COLUMN, StringType())]
            ),
        )

    def can_encode(self, df: DataFrame) -> Column:
        """Return a predicate that is true for rows whose string columns can all be encoded in this charset."""
        _, unsupported_pattern = self._charset()
        string_columns = (
            [name for name, dtype in df.dtypes if dtype == "string"]
            if unsupported_pattern
            else []
        )
        return all_of(
            named(name).isNull() | ~named(name).rlike(unsupported_pattern)
            for name in string_columns
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**self._options(), maxRecordsPerFile=MAX_ROWS_PER_FILE)

    def _options(self) -> dict[str, str | bool]:
        encoding, _ = self._charset()
        return {
            "header": True,
            "sep": self.separator,
            "encoding": encoding,
            "multiLine": self.multiline,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def _charset(self) -> tuple[str, str | None]:
        codec = codecs.lookup(self.charset).name
        if codec not in _CHARSETS:
            raise ValueError(
                f"Unsupported character set {self.charset}; use one of {', '.join(_CHARSETS)}"
            )
        return _CHARSETS[codec]


def build_group_folder_name(value: Column) -> Column:
    """Build a group's folder name so that it is valid on any file system.

    The slug is lossy, so an MD5 suffix prevents collisions between values that differ in case, accents or punctuation.
    """
    text = value.cast("string")
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.coalesce(F.concat(slug, F.lit("-"), F.md5(text)), F.lit("no_group"))
