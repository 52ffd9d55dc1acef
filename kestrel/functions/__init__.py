"""Column expressions shared by the jobs; all run inside the JVM (no Python UDFs)."""

from kestrel.functions.numeric import (
    decimal_text_to_double,
    double_to_jvm_text,
    is_long_text,
    long_text_to_long,
    wrap_to_int32,
)
from kestrel.functions.text import (
    code_points,
    jvm_split_fields,
    jvm_trim,
    space_tokens,
)
from kestrel.functions.epoch import (
    epoch_seconds_to_timestamp,
    floor_div,
    floor_to_multiple,
    utc_date_text,
)

__all__ = [
    "code_points",
    "decimal_text_to_double",
    "double_to_jvm_text",
    "epoch_seconds_to_timestamp",
    "floor_div",
    "floor_to_multiple",
    "is_long_text",
    "jvm_split_fields",
    "jvm_trim",
    "long_text_to_long",
    "space_tokens",
    "utc_date_text",
    "wrap_to_int32",
]
