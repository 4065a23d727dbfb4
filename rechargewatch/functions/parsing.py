"""Parsing of service-log message bodies.

Each message body is one JSON object.  Every field is declared as a nullable
string and typed afterwards, so a JSON number arrives as its text and a
missing field or JSON null arrives as null.  The body is parsed as one member
of an enclosing object, so that text after it makes the whole invalid; a
malformed body (invalid JSON, ``null``, an array, a bare scalar, an empty
string) shows in the corrupt-record column or in a missing second member.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Body field names as the producers write them (case-sensitive, "bussinessRst"
# is spelled so on the wire), mapped to the column names used here.
BODY_FIELDS = {
    "serviceName": "service_name",
    "requestId": "request_id",
    "bussinessRst": "result_code",
    "provinceCode": "province_code",
    "chargefee": "charge_fee_text",
    "receiveNotifyTime": "notify_time",
    "shouldfee": "should_fee_text",
    "startReqTime": "start_req_time",
    "endReqTime": "end_req_time",
}
MALFORMED_FIELD = "_malformed_body"

BODY_SCHEMA = T.StructType(
    [
        T.StructField("body", T.StructType([T.StructField(name, T.StringType(), True) for name in BODY_FIELDS]), True),
        T.StructField("end", T.IntegerType(), True),
        T.StructField(MALFORMED_FIELD, T.StringType(), True),
    ]
)

# Service names, compared ignoring case (white space is significant).
NOTIFY_SERVICE = "rechargenotifyreq"
REQUEST_SERVICE = "sendrechargereq"
# Result code of a successful recharge; compared exactly.
SUCCESS_CODE = "0000"

MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(38, 2)

_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# How the parser renders a JSON number that isn't a plain integer.
_RENDERED_NUMBER = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"


def parse_body(value: Column) -> Column:
    """Struct of ``body`` (its fields as text) and the marks of a valid one."""
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": MALFORMED_FIELD,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    return F.from_json(F.concat(F.lit('{"body":'), value, F.lit(',"end":1}')), BODY_SCHEMA, options)


def field_text(value: Column, parsed: Column, name: str) -> Column:
    """Text of one body field: a string's text, or a number as it was written.

    The parser renders ``50.00`` as ``50.0`` and ``0.0001`` as ``1.0E-4``, so
    the digits of such numbers are taken from the message itself.  Amounts sent
    as strings have no digits there; casting their empty match would cost an
    exception for each.
    """
    text = parsed["body"][name]

    def as_written(digits: Column) -> Column:
        same = (digits != "") & (digits.try_cast("double") == text.try_cast("double"))
        return F.when(same, digits).otherwise(text)

    # Few texts have a point, which is cheaper to look for than the patterns, and
    # reading the digits inside ``transform`` searches the message for them once.
    found = F.array(F.regexp_extract(value, f'"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1))
    rendered = text.contains(".") & text.rlike(_RENDERED_NUMBER)
    return F.when(rendered, F.get(F.transform(found, as_written), F.lit(0))).otherwise(text)


def is_json_object(value: Column, body: Column) -> Column:
    """True when the message is one whole JSON object.

    Text after the object could pass for further members of the enclosing one,
    as in ``{...},"x":1``.  Between brackets instead of braces no such text is
    valid, and the message must be the only element.  That is tried only where
    a comma follows a brace, as few messages need it.
    """
    whole = body["body"].isNotNull() & (body["end"] == 1) & body[MALFORMED_FIELD].isNull()
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(whole & (~value.rlike(r"\}\s*,") | alone), F.lit(False))


def money_from_text(text: Column) -> Column:
    """Amount text to ``decimal(18,2)``.

    Accepts an optional sign, digits and at most one decimal point (leading
    zeros allowed) and rounds half away from zero to cents; anything else
    (``n/a``, ``1,000``, empty, exponent notation) gives null.
    """
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast(MONEY))


def compact_time(text: Column, length: int) -> Column:
    """Timestamp from the first ``length`` characters of ``text``.

    ``length`` 14 reads ``yyyyMMddHHmmss`` and 12 reads ``yyyyMMddHHmm``.  The
    characters must be digits forming a real date and time; the value is read
    as UTC whatever the session time zone.  Invalid or short input gives null.
    """
    pattern = {14: "yyyyMMddHHmmss", 12: "yyyyMMddHHmm"}[length]
    head = F.substring(text, 1, length)
    parsed = F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit(pattern + "X"))
    return F.when(head.rlike("^[0-9]{%d}$" % length), parsed)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp (time-zone independent)."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(86_400_000)).cast("int"))
