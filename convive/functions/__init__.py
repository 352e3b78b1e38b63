"""Column expressions shared by the jobs; all run inside the JVM."""

from convive.functions.columns import (
    dot, haversine_km, log_sigmoid, norm_text, parse_stars, round_half_up,
    text_key, trim_ws, uniform, utc_date, utc_timestamp, vec_to_double, sigmoid,
)

__all__ = [
    "dot", "haversine_km", "log_sigmoid", "norm_text", "parse_stars", "round_half_up",
    "text_key", "trim_ws", "uniform", "utc_date", "utc_timestamp", "vec_to_double", "sigmoid",
]
