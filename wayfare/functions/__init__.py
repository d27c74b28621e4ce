"""Column expressions shared by the operators.

Everything here builds a `Column` from built-in Spark functions, so it runs inside
whole-stage generated code with no Python evaluation.
"""

from wayfare.functions.dates import flight_date, iso_date_text
from wayfare.functions.geo import haversine_m, is_hotel_name
from wayfare.functions.text import (
    digit_runs,
    is_real_tail_number,
    name_words,
    normalized_code,
)

__all__ = [
    "digit_runs",
    "flight_date",
    "haversine_m",
    "is_hotel_name",
    "is_real_tail_number",
    "iso_date_text",
    "name_words",
    "normalized_code",
]
