"""Landed payment files: data lines, typed rows, line checks, header checks and repeats.

Input is one row per physical line (file_path, line_no, line), as
:func:`tillstream.sources.files.read_payment_files` produces from raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.lines import (
    clean_line,
    field_count,
    is_blank,
    is_header,
    raw_field,
    split_fields,
    typed_fields,
)
from tillstream.operators.joins import join_small
from tillstream.operators.rows import rows_with
from tillstream.schemas import FILE_HEADER, PAYMENT_FIELDS


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a payment: not line 1 of a file, not blank, not a repeated header.

    Adds ``text``, the line without byte-order mark and trailing carriage return.
    """
    text = clean_line("line")
    return (
        lines.select("file_path", "line_no", text.alias("text"))
        .where((F.col("line_no") != 1) & ~is_blank("text") & ~is_header("text"))
    )


def file_payments(lines: DataFrame) -> DataFrame:
    """One typed payment row per data line, fields bound by position whatever the header says."""
    raw = split_fields("text").alias("_raw")
    return data_lines(lines).select("file_path", "line_no", raw).select(
        "file_path", "line_no", *typed_fields(F.col("_raw"))
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become clean payments, with the first failing check.

    'field_count' (not seven fields after quote handling), 'bad_number'
    (payment_id, customer_id or amount non-empty but not a number of its type),
    'bad_date' (payment_date non-empty but not an accepted form). Empty fields pass.
    """
    raw = F.col("_raw")
    typed = dict(zip(PAYMENT_FIELDS, typed_fields(raw)))

    def bad(name: str):
        text = raw_field(raw, name)
        return text.isNotNull() & (F.trim(text) != "") & typed[name].isNull()

    reason = (
        F.when(field_count("text") != len(PAYMENT_FIELDS), F.lit("field_count"))
        .when(bad("payment_id") | bad("customer_id") | bad("amount"), F.lit("bad_number"))
        .when(bad("payment_date"), F.lit("bad_date"))
    )
    checked = (
        data_lines(lines)
        .select("file_path", "line_no", "text", split_fields("text").alias("_raw"))
        .select("file_path", "line_no", reason.alias("reason"))
    )
    return rows_with(checked, "reason")


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: its header text, whether it is the expected one, and how many data lines it has."""
    text = clean_line("line")
    data = (F.col("line_no") != 1) & ~is_blank(text) & ~is_header(text)
    return lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, text)).alias("header"),
        F.count(F.when(data, F.lit(1))).alias("data_lines"),
    ).select("file_path", "header", (F.col("header") == F.lit(FILE_HEADER)).alias("matches"), "data_lines")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data line texts that occur two or more times within or across files.

    Per text: copies, distinct files, and the first occurrence (smallest file
    path, then smallest line number in it). A first pass counts 32-byte digests
    of the texts, so only digests cross the shuffle for the many lines that
    occur once; the second groups the texts of repeated digests exactly.
    """
    data = data_lines(lines).withColumn("_digest", F.sha2(F.col("text"), 256))
    repeated = (
        data.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_digest")
    )
    candidates = join_small(data, repeated, "_digest", "left_semi")
    first = F.min(F.struct("file_path", "line_no"))
    return (
        candidates.groupBy(F.col("text").alias("line"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_path").alias("files"),
            first.alias("_first"),
        )
        .where(F.col("copies") >= 2)
        .select("line", "copies", "files", F.col("_first.file_path").alias("first_file"),
                F.col("_first.line_no").alias("first_line_no"))
    )


def publish_count(lines: DataFrame) -> DataFrame:
    """Messages a publishing run sends (data lines, repeats included) and files they come from."""
    return data_lines(lines).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("file_path").alias("files"),
    )
