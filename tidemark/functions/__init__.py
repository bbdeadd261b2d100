"""Column expressions used by the operators; all are built-in Spark functions."""

from tidemark.functions.parsing import (
    is_json_object,
    json_number_literal,
    parse_record,
    utf8_text,
)
from tidemark.functions.typing import (
    delete_flag,
    scheduled_load_time,
    to_day,
    to_decimal,
    to_instant,
)

__all__ = [
    "delete_flag",
    "is_json_object",
    "json_number_literal",
    "parse_record",
    "scheduled_load_time",
    "to_day",
    "to_decimal",
    "to_instant",
    "utf8_text",
]
