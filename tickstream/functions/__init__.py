"""Column functions: time conversion, move arithmetic, text rendering, JSON.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation and behave the same on batch and streaming DataFrames.
"""
from tickstream.functions.math import pct_move, z_score
from tickstream.functions.text import (
    alert_message,
    anomaly_headline,
    article_text,
    python_fixed2,
    python_utc_text,
)
from tickstream.functions.time import (
    epoch_ms_to_time,
    epoch_s_to_time,
    in_market_hours,
    utc_date,
    utc_floor,
)

__all__ = [
    "alert_message",
    "anomaly_headline",
    "article_text",
    "epoch_ms_to_time",
    "epoch_s_to_time",
    "in_market_hours",
    "pct_move",
    "python_fixed2",
    "python_utc_text",
    "utc_date",
    "utc_floor",
    "z_score",
]
