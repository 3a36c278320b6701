"""Column expressions that turn message bytes into payment fields and back.

Everything here is a built-in Spark expression, so it runs inside the JVM and
is evaluated once per row in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.schemas import MONEY, PAYMENT_FIELDS, payment_schema

# JSON reader settings: times without an offset are UTC, whatever the session says.
JSON_READ_OPTIONS = {"timeZone": "UTC", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Date texts that are read: ISO-8601 with 'T' or a space, a fraction and an offset if there are any.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
HAS_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"
NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"

# Payment fields that hold free text.
TEXT_FIELDS = frozenset({"city", "district", "country"})

# JSON writer settings: ISO-8601 UTC with milliseconds and 'Z'; null fields left out.
JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "ignoreNullFields": "true",
}


def as_text(col: Column | str) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def _amount(text: Column, amount: Column) -> Column:
    """The amount as read, but null where its text has a comma, which the JSON reader skips over."""
    comma = F.regexp_like(text, F.lit(r'"amount"\s*:\s*"[^"]*,')) & F.get_json_object(text, "$.amount").contains(",")
    return F.when(F.coalesce(comma, F.lit(False)), None).otherwise(amount)


def _number_text(text: Column, field: str, value: Column) -> Column:
    """A text field as read, but with the digits of the payload where it holds a JSON number, which the reader rewrites."""
    found = F.regexp_extract(text, rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    number = value.try_cast("double")
    same = F.regexp_like(value, F.lit(r"^-?\d+\.\d+(E-?\d+)?$")) & (found.try_cast("double") == number)
    quoted = F.regexp_like(text, F.lit(rf'"{field}"\s*:\s*"'))
    return F.when(F.coalesce(same & ~quoted, F.lit(False)), found).otherwise(value)


def _payment_date(text: Column, date: Column) -> Column:
    """ISO-8601 text, in UTC unless it says otherwise, or a JSON number of epoch seconds; else null.

    Only for digits is the payload looked at again, to tell a number from quoted digits.
    """
    iso = F.when(F.regexp_like(date, F.lit(r".{11}.*" + HAS_OFFSET)), date).otherwise(F.concat(date, F.lit("Z")))
    quoted = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.payment_date", "variant")) == "STRING"
    seconds = F.when(~quoted, F.timestamp_seconds(date.try_cast("decimal(18,6)")))
    return F.when(F.regexp_like(date, F.lit(ISO_TIME)), iso.try_cast("timestamp")).when(
        F.regexp_like(date, F.lit(NUMBER)), seconds
    )


def decode_payment(
    text: Column | str,
    money: T.DataType = MONEY,
    fields: tuple[str, ...] = PAYMENT_FIELDS,
    corrupt_column: str | None = None,
) -> Column:
    """Parse a JSON payment object into a struct of typed fields.

    Field names match exactly and unknown fields are ignored. A field that is
    missing, null or of the wrong type is null while the others survive; a
    payload that is not one complete JSON object gives null.
    Quoted numbers are accepted for the money field only, rounded half-up.
    Dates are full ISO-8601 times or JSON numbers of epoch seconds.

    With ``corrupt_column`` the struct gains that string field holding the raw
    text of any payload Spark could not read completely, mistyped fields
    included; the fields it could read keep their values.
    """
    c = F.col(text) if isinstance(text, str) else text
    schema = payment_schema(money, fields)
    options = dict(JSON_READ_OPTIONS)
    if corrupt_column:
        schema = schema.add(corrupt_column, T.StringType(), True)
        options["columnNameOfCorruptRecord"] = corrupt_column
        return F.from_json(c, schema, options)
    exact = isinstance(money, T.DecimalType)
    if exact:
        options["allowNonNumericNumbers"] = "false"
    read = T.StructType([T.StructField(f.name, T.StringType() if f.name == "payment_date" else f.dataType) for f in schema])
    # Only one complete value leaves the array with two elements, the last of them the closing mark.
    outer = T.ArrayType(T.StructType([*read, T.StructField("_end", T.BooleanType())]))
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit(',{"_end":true}]')), outer, options)

    def checked(both: Column) -> Column:
        r = both[0]
        values = {f: r[f] for f in fields}
        for f in TEXT_FIELDS.intersection(fields):
            values[f] = _number_text(c, f, r[f])
        if exact and "amount" in values:
            values["amount"] = _amount(c, r["amount"])
        if "payment_date" in values:
            values["payment_date"] = _payment_date(c, r["payment_date"])
        whole = (F.size(both) == 2) & r.isNotNull() & F.get(both, F.lit(1))["_end"]
        return F.when(whole, F.struct(*[v.alias(f) for f, v in values.items()]))

    # The lambda's argument is the array parsed once, however many of its fields are checked.
    return F.transform(F.array(parsed), checked)[0]


def is_blank(text: Column | str) -> Column:
    """Zero characters or only white space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_like(c, F.lit(r"^\s*$"))


def encode_json(*cols: Column | str) -> Column:
    """One JSON object of the given columns in their order; null fields are left out."""
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)


def message_key(col: Column | str) -> Column:
    """Decimal text of an id, null when the id is null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
