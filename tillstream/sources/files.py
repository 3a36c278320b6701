"""Delimited files: landed payment files in, summary files out, and the console.

Any Hadoop URI works as a path (object stores included, given their connector).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators.joins import join_small
from tillstream.schemas import FILE_LINES, payment_schema
from tillstream.session import run_folder

# Options that make the delimited summary file round-trip exactly: '|' separated,
# a header, null written empty, empty text as two quotes, surrounding spaces kept, quotes where needed.
SUMMARY_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, a field without text or quotes takes the null value, which must differ from empty text.
SUMMARY_READ_OPTIONS = {**SUMMARY_CSV_OPTIONS, "nullValue": "\0", "emptyValue": "", "multiLine": "true"}

# Names of files that Spark decompresses as it reads them.
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"


def lines_of_text(files: DataFrame, path_col: str = "path", text_col: str = "value") -> DataFrame:
    """Whole-file text rows to one row per physical line: file_path, 1-based line_no, line.

    Lines split on '\\n' (a '\\r' before it stays in the line); a final newline
    ends the last line rather than starting an empty one. An empty file has no lines.
    """
    body = F.regexp_replace(F.col(text_col), r"\n\z", "")
    return files.where(F.col(text_col) != "").select(
        F.col(path_col).alias("file_path"), F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")
    ).select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def read_payment_files(
    spark: SparkSession, path: str, glob: str = "*.csv", recursive: bool = True, output: str | None = None
) -> DataFrame:
    """Landed payment files as one row per physical line, in the layout the file jobs take.

    Several tasks share a large file, each reading a split of it. They write
    their lines, with the split and the order in it, to a table under ``output``
    (by default a fresh folder under the shared one). The line counts of the
    splits before it then turn a line's place in its split into its line number.
    The table also keeps numbers right if files change or executors are lost later.

    Lines split on '\\n' alone, and an empty file has none. A byte-order mark stays
    in the first line, except in compressed files, each of which one task reads.
    """
    folder = output or run_folder(spark, "payment-file-lines")
    placed = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .text(path)
        .select(
            F.input_file_name().alias("file_path"),
            F.input_file_block_start().alias("split"),
            # Counts up by one from line to line within a split, as one task reads it in order.
            F.monotonically_increasing_id().alias("place"),
            F.col("_metadata.file_size").alias("file_bytes"),
            (F.octet_length("value") + 1).alias("bytes"),
            F.col("value").alias("line"),
        )
    )
    placed.write.parquet(folder)
    return _numbered_lines(spark.read.schema(placed.schema).parquet(folder))


def _numbered_lines(placed: DataFrame) -> DataFrame:
    """Lines by their place in a split to (file_path, line_no, line), by the line counts of earlier splits.

    Spark's line reader drops a byte-order mark. The file is then larger than its
    lines by the mark's three bytes, or by two if no newline ends it.
    """
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_path")
    dropped = (F.col("file_bytes") - F.sum("bytes").over(whole)).isin(2, 3) & ~F.col("file_path").rlike(COMPRESSED)
    splits = (
        placed.groupBy("file_path", "file_bytes", "split")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"), F.sum("bytes").alias("bytes"))
        .select(
            "file_path",
            "split",
            (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"),
            dropped.alias("marked"),
        )
    )
    numbered = join_small(placed, splits, ["file_path", "split"]).withColumn("line_no", F.col("place") + F.col("shift"))
    mark = F.when(F.col("marked") & (F.col("line_no") == 1), F.lit("\ufeff")).otherwise(F.lit(""))
    return numbered.withColumn("line", F.concat(mark, "line")).select(*[F.col(f.name).cast(f.dataType) for f in FILE_LINES.fields])


def stream_payment_files(
    spark: SparkSession, folder: str, glob: str | None = None, path_column: str | None = None
) -> DataFrame:
    """Files landing in ``folder`` as a stream of (file_path, line_no, line); each file is read once.

    ``file_path`` is the file's own path, or the value of the partition column
    ``path_column`` when the folder is laid out as ``<path_column>=<value>/``.
    """
    fields = [T.StructField("value", T.StringType(), True)]
    if path_column:
        fields.append(T.StructField(path_column, T.StringType(), True))
    reader = spark.readStream.schema(T.StructType(fields)).option("wholetext", "true").format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    path = F.col(path_column) if path_column else F.input_file_name()
    return lines_of_text(files.select(path.alias("path"), "value"))


def read_payment_csv(
    spark: SparkSession, path: str, enforce_schema: bool = True, options: dict | None = None
) -> DataFrame:
    """Clean payment files through Spark's CSV reader: '|'-separated, header skipped, fields by position.

    The seven payment fields bind by position (``enforce_schema``), whatever
    the header says; ``payment_date`` stays text. Files with blank lines,
    repeated headers or quoted separators are better read with
    :func:`read_payment_files`, which keeps line numbers for checking them.
    """
    schema = T.StructType(
        [
            T.StructField(f.name, T.StringType() if f.name == "payment_date" else f.dataType, True)
            for f in payment_schema().fields
        ]
    )
    opts = {
        "sep": "|",
        "header": "true",
        "enforceSchema": str(enforce_schema).lower(),
        "mode": "PERMISSIVE",
        **(options or {}),
    }
    return spark.read.schema(schema).options(**opts).csv(path)


def write_single_csv(df: DataFrame, path: str, overwrite: bool = False, options: dict | None = None) -> None:
    """Write rows, in their current order, as exactly one delimited file with a header under ``path``.

    Meant for small results such as one row per country: the rows are joined
    into one partition without another shuffle. Fails if ``path`` exists unless
    ``overwrite``; never appends.
    """
    opts = {**SUMMARY_CSV_OPTIONS, **(options or {})}
    df.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict | None = None) -> DataFrame:
    """Read small delimited files back with an explicit schema, binding columns by position.

    Quoted text may hold line breaks, so one task reads each file.
    """
    opts = {**SUMMARY_READ_OPTIONS, **(options or {})}
    return spark.read.schema(schema).options(**opts).csv(path)


def show_on_console(df: DataFrame, rows: int, truncate: bool = False) -> None:
    """Print the first ``rows`` rows through Spark's console sink, cells untruncated by default."""
    df.write.format("console").option("numRows", rows).option("truncate", str(truncate).lower()).save()
