"""Round-trip reading and writing of delimited text files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, replace
from pyspark.sql.types import StringType, StructField, StructType

from tallyloom.functions.text import unescape_path
from tallyloom.operators.ordering import number_rows
from tallyloom.sources.versions import VersionedFolder

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class TextFormat:
    """A CSV dialect shared by the reader and writer to keep their options consistent.

    Preserves delimiters, quotes, newlines and surrounding whitespace. A string equal to
    ``null_mark`` is read as null, unless it contains a backslash and ``double_backslashes`` is set.
    ``multiline=False`` lets Spark split large files that are known to have one record per line.
    """

    separator: str = ","
    null_mark: str = ""
    header: bool = False
    multiline: bool = True
    double_backslashes: bool = False
    line_end: str | None = "\n"

    @property
    def options(self) -> dict[str, str]:
        """Spark CSV options for this dialect. Line endings are detected if ``line_end`` is None."""
        return {
            "sep": self.separator,
            "nullValue": self.null_mark,
            "header": str(self.header).lower(),
            "multiLine": str(self.multiline).lower(),
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            "timeZone": "UTC",
            "mode": "FAILFAST",
            **({"lineSep": self.line_end} if self.line_end else {}),
        }

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as delimited text files. Fails if ``path`` already exists."""
        writer = self._replace_in_texts(df, "\\", "\\\\").write.options(**self.options)
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            *partition_by
        ).csv(path)

    def publish(
        self, df: DataFrame, folder: VersionedFolder, partition_by: Sequence[str] = ()
    ) -> str:
        """Write ``df`` as the next version of ``folder`` and return the output path."""
        with folder.new_version() as path:
            self.write(df, path, partition_by)
        return path

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read delimited files, applying ``schema`` by position. Fails on malformed rows."""
        df = spark.read.schema(schema).options(**self.options).csv(path)
        return self._replace_in_texts(df, "\\\\", "\\")

    def read_by_header(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        renames: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read delimited files, matching columns by header name rather than position.

        After ``renames``, columns in ``schema`` get their declared type; others remain strings.
        """
        headers = spark.read.options(**self.options).csv(path).columns
        names = [(renames or {}).get(header, header) for header in headers]
        fields = [
            schema[n] if n in schema.names else StructField(n, StringType())
            for n in names
        ]
        source_fields = [
            StructField(header, field.dataType)
            for header, field in zip(headers, fields)
        ]
        return self.read(spark, path, StructType(source_fields)).toDF(*names)

    def _replace_in_texts(self, df: DataFrame, old: str, new: str) -> DataFrame:
        if not self.double_backslashes:
            return df
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        return df.withColumns(
            {name: replace(name, lit(old), lit(new)) for name in string_cols}
        )


CSV_WITH_HEADER = TextFormat(header=True)
# Dialects for database imports and Hive text tables.
IMPORT_TEXT_FORMAT = TextFormat(null_mark="null")
WAREHOUSE_TEXT_FORMAT = TextFormat(
    separator="\x01", null_mark="\\N", double_backslashes=True
)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``line_id``, ``file_name``, ``line_no`` and ``line_text`` columns.

    Large files remain splittable: lines are ordered by split offset, then by position within
    the split.
    """
    lines_df = spark.read.text(path).select(
        unescape_path(col("_metadata.file_name")).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("line_text"),
    )
    with_line_id_df = number_rows(
        lines_df, "line_id", ["file_name", "split_start", "arrival"]
    )
    with_line_no_df = number_rows(
        with_line_id_df, "line_no", ["line_id"], by=["file_name"]
    )
    return with_line_no_df.select(
        "line_id", "file_name", col("line_no").cast("int"), "line_text"
    )
