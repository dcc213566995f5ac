"""Column expressions shared by the loads: cuts, parsers, calendar parts, hashing.

Every function here builds a ``pyspark.sql.Column`` from built-in functions, so
it runs inside whole-stage code generation on the executors.
"""

from gesso.functions.calendar import date_parts, month_start
from gesso.functions.change import tracked_change
from gesso.functions.hashing import seeded_hash, seeded_index, seeded_unit
from gesso.functions.parse import parse_int, parse_mdy_date, parse_money
from gesso.functions.text import cut, is_blank, normalize_email, phone_tail, trim_ws

__all__ = [
    "cut", "date_parts", "is_blank", "month_start", "normalize_email", "parse_int",
    "parse_mdy_date", "parse_money", "phone_tail", "seeded_hash", "seeded_index",
    "seeded_unit", "tracked_change", "trim_ws",
]
