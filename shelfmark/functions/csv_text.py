"""Column expressions for parsing the feeds' CSV dialect.

Spark's CSV reader assumes one header per directory, provides no record numbers and silently repairs malformed quotes.
Feed ingestion needs per-file headers, record numbers and strict quoting, so it uses these expressions instead.
All repetitions are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values parsed as null, including in string columns. These match the pandas default NA values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?:[^,"\r\n]++|\r(?!\n))*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, "\\A\ufeff", "")


def is_well_quoted(text: Column) -> Column:
    """Check that every quote either encloses a whole field or is escaped by doubling inside a quoted field."""
    return text.rlike(_WELL_QUOTED)


def split_records(text: Column) -> Column:
    """Split correctly quoted CSV text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into fields and unquote them."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED}|[^,]*+),"), 1
    )
    return F.transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_MARKERS), field)


def trim_name(name: Column) -> Column:
    return F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")


def snake_case(name: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", "_"), F.lit("_"))


def to_number(field: Column) -> Column:
    """Parse a field as a finite double, returning null if it is invalid."""
    value = field.try_cast("double")
    return F.when(field.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def to_whole_number(field: Column) -> Column:
    """Parse a field as a 64-bit integer (``12``, ``12.0``, ``1.2e1``), returning null if it is invalid.

    The check for a fractional part uses the digit string, because doubles lose integer precision beyond 2**53.
    """
    digits = F.rtrim(F.regexp_replace(field, r"[eE].*|[^0-9]", ""), F.lit("0"))
    exponent = F.coalesce(
        F.regexp_extract(field, r"[eE](\S+)", 1).try_cast("double"), F.lit(0)
    )
    num_integer_digits = (
        F.length(F.regexp_extract(field, r"\A *[+-]?([0-9]*)", 1)) + exponent
    )
    magnitude = F.abs(to_number(field))
    is_integer = magnitude.between(1, 1e19) & (F.length(digits) <= num_integer_digits)
    return (
        F.when(field.rlike(r"\A[0-9]{1,18}\z"), field.try_cast("bigint"))
        .when((magnitude == 0) & (digits == ""), 0)
        .when(is_integer, field.try_cast("decimal(38,0)").try_cast("bigint"))
    )
