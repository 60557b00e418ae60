"""Column expressions shared by the operators; all run inside Spark's JVM."""

from obsengine.functions.columns import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    TIME_TEXT_FORMAT,
    epoch_seconds,
    epoch_to_timestamp,
    first_element,
    format_time,
    parse_decimal,
    value_range,
    widen,
)
from obsengine.functions.json import is_json_object, rows_to_json
