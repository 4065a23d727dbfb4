"""Column expressions shared by the jobs: JSON body parsing, compact time
stamps, money parsing and exact one-decimal rate text."""

from rechargewatch.functions.parsing import (
    BODY_SCHEMA,
    MONEY,
    NOTIFY_SERVICE,
    REQUEST_SERVICE,
    SUCCESS_CODE,
    compact_time,
    epoch_millis,
    money_from_text,
    parse_body,
    utc_date,
)
from rechargewatch.functions.rates import one_decimal_ratio
from rechargewatch.functions.text import strip_space, space_tokens
