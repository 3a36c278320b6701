"""Data-quality checks on message payloads: a status per message, and a valid/quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.payload import JSON_READ_OPTIONS, as_text, decode_payment, is_blank
from tillstream.schemas import PAYMENT_FIELDS
from tillstream.session import settings


def _first(*checks: tuple[Column, str], default: str | None) -> Column:
    out = None
    for cond, label in checks:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def payload_status(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each message with the first problem of its payload, or 'ok'.

    In order: 'null', 'empty' (no bytes or only white space), 'not_object'
    (junk, truncated text, an array or a bare value), then 'no_payment_id',
    'no_amount', 'no_country', 'no_payment_date' for a field that decodes to null.
    Each check is computed once per message before the first match is chosen.
    """
    checks = _payload_checks(messages, ("payment_id", "amount", "country", "payment_date"), keep=keep)
    rec = F.col("_rec")
    status = _first(
        (F.col("_null"), "null"),
        (F.col("_blank"), "empty"),
        (rec.isNull(), "not_object"),
        (rec["payment_id"].isNull(), "no_payment_id"),
        (rec["amount"].isNull(), "no_amount"),
        (rec["country"].isNull(), "no_country"),
        (rec["payment_date"].isNull(), "no_payment_date"),
        default="ok",
    )
    return checks.select(*keep, status.alias("status"))


def _payload_checks(messages: DataFrame, fields: tuple[str, ...], keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Payload text, framing flags and the decoded record, each computed once per message."""
    text = messages.select(*keep, F.col("value").isNull().alias("_null"), as_text("value").alias("_text"))
    return text.select(
        *keep,
        "_null",
        "_text",
        is_blank("_text").alias("_blank"),
        decode_payment("_text", fields=fields).alias("_rec"),
    )


def classify_payments(messages: DataFrame) -> DataFrame:
    """Every message decoded, with ``reason`` null for a valid payment or the first rejection reason.

    Valid means payment_id, amount and country all decode to non-null values.
    Reasons: 'unparseable' (null, empty or not one JSON object), then
    'no_payment_id', 'no_amount', 'no_country'. ``payload`` keeps the text of
    rejected messages only.
    """
    checks = _payload_checks(messages, PAYMENT_FIELDS, keep=("partition", "offset", "timestamp"))
    rec = F.col("_rec")
    reason = _first(
        (F.col("_null") | F.col("_blank") | rec.isNull(), "unparseable"),
        (rec["payment_id"].isNull(), "no_payment_id"),
        (rec["amount"].isNull(), "no_amount"),
        (rec["country"].isNull(), "no_country"),
        default=None,
    )
    return checks.select(
        "partition",
        "offset",
        "timestamp",
        *[rec[f].alias(f) for f in PAYMENT_FIELDS],
        F.when(reason.isNotNull(), F.col("_text")).alias("payload"),
        reason.alias("reason"),
    )


def write_outcomes(df: DataFrame, path: str, mode: str, row_group_bytes: int | None = None) -> None:
    """Write rows to one folder per value of ``outcome``, of which there are few.

    Each task keeps a file open per outcome. By default Spark would sort a task's rows by outcome first, and so
    hold all of them in memory.
    """
    writer = df.write.mode(mode).partitionBy("outcome")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    with settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 8}):
        writer.parquet(path)


def write_validated(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write valid payments and the quarantine in one pass, as two tables under ``path``.

    A single partitioned write puts every message in exactly one of
    ``outcome=valid`` and ``outcome=quarantine``; the input is read once.
    """
    classified = classify_payments(messages).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    write_outcomes(classified, path, mode)


def read_valid(spark, path: str) -> DataFrame:
    """The valid payments table written by :func:`write_validated`."""
    table = spark.read.parquet(path).where(F.col("outcome") == "valid")
    return table.select("partition", "offset", "timestamp", *PAYMENT_FIELDS)


def read_quarantine(spark, path: str) -> DataFrame:
    """The quarantine table written by :func:`write_validated`: position, payload text and reason.

    Messages that :func:`rescue_quarantined` has moved to the valid table are no longer in it.
    """
    return _quarantined(spark, path).select("partition", "offset", "payload", "reason")


def _quarantined(spark, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    rescued = table.where("outcome = 'valid' and reason is not null").select("partition", "offset")
    return table.where(F.col("outcome") == "quarantine").join(rescued, ["partition", "offset"], "left_anti")


def decode_leniently(payloads: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Payload texts (column ``payload``) decoded like payments, but also from an array around one object, and
    with field names in any ASCII letter case.

    The exact name counts if its value decodes; else the first by code point of the other names whose value does.
    Returns ``keep``, which identifies a row, and the payment fields, for payloads with any such field.
    """
    text = F.trim("payload")
    inner = F.when(text.startswith("["), F.regexp_replace(text, r"^\[([\s\S]*)\]$", "$1")).otherwise(text)
    closed = F.concat(F.lit("["), inner, F.lit(',{"_end":true}]'))
    read = payloads.select(*keep, F.from_json(closed, "array<map<string,variant>>", JSON_READ_OPTIONS).alias("read"))
    whole = "if(size(read) = 2 and map_keys(read[1]) = array('_end'), map_entries(read[0]), null)"
    entries = read.select(*keep, F.posexplode(F.expr(whole)).alias("at", "e")).select(*keep, "at", "e.key", "e.value")
    # Each value is put under its proper name and read by the same rules as a whole payload.
    name = F.translate("key", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    alone = F.concat(F.lit('{"'), F.col("name"), F.lit('":'), F.to_json("value"), F.lit("}"))
    named = entries.withColumn("name", name).where(F.col("name").isin(*PAYMENT_FIELDS))
    decoded = named.select(*keep, "at", "key", (F.col("key") != F.col("name")).alias("other"), decode_payment(alone).alias("r"))
    # Of a name that is repeated the last value counts.
    order = F.struct("other", "key", -F.col("at"))
    best = [F.expr(f"min_by(r.{f}, o) filter (where r.{f} is not null)").alias(f) for f in PAYMENT_FIELDS]
    return decoded.withColumn("o", order).groupBy(*keep).agg(*best)


def rescue_quarantined(spark, path: str) -> DataFrame:
    """Move quarantined messages that :func:`decode_leniently` makes valid payments to the valid table under ``path``.

    One append moves them: what the valid table holds is no longer in quarantine, so a rerun moves nothing twice.
    Rescued rows keep the reason of their rejection. Returns all rows rescued so far.
    """
    waiting = _quarantined(spark, path)
    read = decode_leniently(waiting).where("payment_id is not null and amount is not null and country is not null")
    rescued = waiting.select("partition", "offset", "timestamp", "payload", "reason").join(read, ["partition", "offset"])
    columns = ["partition", "offset", "timestamp", *PAYMENT_FIELDS, "payload", "reason"]
    write_outcomes(rescued.select(*columns, F.lit("valid").alias("outcome")), path, "append")
    table = spark.read.parquet(path).where("outcome = 'valid' and reason is not null")
    return table.select("partition", "offset", *PAYMENT_FIELDS)


# JSON types of a value, by the start of the type that Spark reads it as; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def payload_fields(messages: DataFrame) -> DataFrame:
    """Which top-level fields the payloads hold, with which JSON types, in how many messages and since when.

    Names come from the payloads themselves, so misspelt and new fields show; ``known`` marks those that the
    decoder reads. Payloads that are not one complete JSON object are left out. A name that an object repeats
    counts once, with its last value.
    """
    closed = F.concat(F.lit("["), as_text("value"), F.lit(',{"_end":true}]'))
    read = messages.select("timestamp", F.from_json(closed, "array<map<string,variant>>", JSON_READ_OPTIONS).alias("read"))
    # An object is followed by the closing mark alone; anything else was not one complete object.
    whole = "if(size(read) = 2 and map_keys(read[1]) = array('_end'), map_entries(read[0]), null)"
    entries = read.select("timestamp", F.expr(whole).alias("entries"))
    last = "filter(entries, (e, i) -> not exists(slice(entries, i + 2, size(entries)), later -> later.key = e.key))"
    each = entries.select("timestamp", F.explode(F.expr(last)).alias("e"))
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant("e.value"), F.lit("VOID")), "^[A-Z]+", 0)
    named = each.select("timestamp", F.col("e.key").alias("field"), kind.alias("kind"))
    named_type = F.coalesce(F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])[F.col("kind")], F.lit("number"))
    return named.groupBy("field", named_type.alias("type")).agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).select("field", "type", F.col("field").isin(*PAYMENT_FIELDS).alias("known"), "messages", "first_seen", "last_seen")


# Text forms of payment_date, tested in this order; the first match names the form.
DATE_FORMS = (
    ("epoch_seconds", r"^-?\d+$"),
    ("iso_utc", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"),
    ("iso_offset", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:?\d{2}$"),
    ("space_separated", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"),
)


def date_forms(messages: DataFrame) -> DataFrame:
    """Per log partition, how many payloads carry payment_date in each text form.

    Forms: 'missing' (absent, null, or no readable payload), 'epoch_seconds',
    'iso_utc', 'iso_offset', 'space_separated', else 'other' (text that the
    decoder turns into a null date). A number reads as its JSON text.
    """
    date = F.from_json(as_text("value"), "payment_date string", {"mode": "PERMISSIVE"})["payment_date"]
    staged = messages.select("partition", date.alias("_raw"), as_text("value").alias("_text"))
    # Quoted digits are no epoch seconds to the decoder.
    quoted = F.regexp_like("_raw", F.lit(DATE_FORMS[0][1])) & F.regexp_like("_text", F.lit(r'"payment_date"\s*:\s*"'))
    form = F.when(F.col("_raw").isNull(), F.lit("missing")).when(quoted, F.lit("other"))
    for name, pattern in DATE_FORMS:
        form = form.when(F.regexp_like(F.col("_raw"), F.lit(pattern)), F.lit(name))
    return staged.groupBy("partition", form.otherwise(F.lit("other")).alias("form")).agg(
        F.count(F.lit(1)).alias("messages")
    )
