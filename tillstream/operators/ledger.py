"""One clean table of payments from the topic and the landed files, each payment once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.lines import clean_line, field_texts, typed_texts
from tillstream.operators.files import data_lines
from tillstream.operators.joins import join_small
from tillstream.operators.quality import classify_payments, write_outcomes
from tillstream.schemas import PAYMENT_FIELDS
from tillstream.session import settings

TOPIC, FILE = "topic", "file"

# Columns of the stored records.
RECORD = (
    "source string, timestamp timestamp, partition int, offset long, file_path string, line_no int, payment_id long, "
    "customer_id long, amount decimal(18,2), payment_date timestamp, city string, district string, country string, "
    "payload string, reason string, outcome string"
)

# What the ledger keeps of a payment beside its id.
DETAILS = tuple(f for f in PAYMENT_FIELDS if f != "payment_id")

# Choosing one record per payment sorts the records of a task in memory, so tasks get
# about this much of the stored records, and of the shuffled ones, whatever their number.
TASK_BYTES = 16 * 1024 * 1024
TASK_RECORDS = 250_000


def _missing() -> Column:
    """The first field that a valid payment lacks, as a rejection reason."""
    return (
        F.when(F.col("payment_id").isNull(), "no_payment_id")
        .when(F.col("amount").isNull(), "no_amount")
        .when(F.col("country").isNull(), "no_country")
    )


def file_payments_by_name(lines: DataFrame) -> DataFrame:
    """One typed payment per data line, with fields bound by the names in the file's own header.

    Adds ``text``, the line, and ``reason``: null for a valid payment, 'bad_header' for all lines of a file
    whose first line is not the seven names once each in any order, or the first field missing.
    """
    names = F.split(clean_line("line"), r"\|", -1)
    headers = lines.where("line_no = 1").groupBy("file_path").agg(F.min(names).alias("names"))
    expected = F.array_sort(F.array(*[F.lit(f) for f in PAYMENT_FIELDS]))
    headers = headers.where(F.array_sort("names") == expected)
    split = data_lines(lines).select("file_path", "line_no", "text", field_texts("text").alias("texts"))
    named = join_small(split, headers, "file_path", "left")
    by_name = {f: F.get("texts", F.array_position("names", F.lit(f)).cast("int") - 1) for f in PAYMENT_FIELDS}
    typed = named.select("file_path", "line_no", "text", F.col("names").isNull().alias("unbound"), *typed_texts(by_name))
    return typed.withColumn("reason", F.when(F.col("unbound"), "bad_header").otherwise(_missing())).drop("unbound")


def payment_records(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Every message and data line as one record: where it came from, its fields, and why it is rejected, if it is."""
    place = {"timestamp": "timestamp", "partition": "int", "offset": "long", "file_path": "string", "line_no": "int"}

    def record(df: DataFrame, source: str, text: str) -> DataFrame:
        places = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in place.items()]
        payload = F.when(F.col("reason").isNotNull(), F.col(text)).alias("payload")
        return df.select(F.lit(source).alias("source"), *places, *PAYMENT_FIELDS, payload, "reason")

    return record(classify_payments(messages), TOPIC, "payload").union(record(file_payments_by_name(lines), FILE, "text"))


def winners(records: DataFrame) -> DataFrame:
    """One row per payment_id of valid records: a message before a line, then the earliest of its kind.

    Messages are ordered by timestamp, partition and offset, lines by path and number.
    """
    order = F.struct((F.col("source") == FILE).alias("from_file"), "timestamp", "partition", "offset", "file_path", "line_no")
    best = records.groupBy("payment_id").agg(F.min_by(F.struct("source", *DETAILS), order).alias("row"))
    return best.select("payment_id", "row.*")


def write_ledger(messages: DataFrame, lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ledger to ``path``/ledger; all records are kept in ``path``/records, split into valid and rejected.

    The sources are read and parsed once. The rejected records carry their text and the reason.
    """
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected").alias("outcome")
    write_outcomes(payment_records(messages, lines).select("*", outcome), f"{path}/records", mode, row_group_bytes=TASK_BYTES)
    spark = messages.sparkSession
    valid = read_records(spark, path, "valid")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-valid.count() // TASK_RECORDS))
    small_tasks = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.shuffle.partitions": tasks,
    }
    with settings(spark, small_tasks):
        winners(valid).write.mode(mode).parquet(f"{path}/ledger")


def read_records(spark, path: str, outcome: str) -> DataFrame:
    """The 'valid' or the 'rejected' records that :func:`write_ledger` kept."""
    return spark.read.schema(RECORD).parquet(f"{path}/records").where(F.col("outcome") == outcome).drop("outcome")
