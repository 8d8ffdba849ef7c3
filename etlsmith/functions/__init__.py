"""Column expressions: every function takes and returns ``Column`` objects and
stays inside Spark's JVM expressions, so plans keep whole-stage code generation."""

from etlsmith.functions.emails import prefix_ok, strict_ok, symbols_ok
from etlsmith.functions.names import initial, make_principal
from etlsmith.functions.network import network_label
from etlsmith.functions.phones import phone_status, repair_phone
from etlsmith.functions.times import (
    expiry_priority,
    normalize_seconds,
    parse_dotted_timing,
    parse_timestamp_text,
    wall_time_to_utc,
    years_until,
)
from etlsmith.functions.units import celsius_to_fahrenheit

__all__ = [
    "celsius_to_fahrenheit",
    "expiry_priority",
    "initial",
    "make_principal",
    "network_label",
    "normalize_seconds",
    "parse_dotted_timing",
    "parse_timestamp_text",
    "phone_status",
    "prefix_ok",
    "repair_phone",
    "strict_ok",
    "symbols_ok",
    "wall_time_to_utc",
    "years_until",
]
