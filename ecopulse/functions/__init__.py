"""Column-level building blocks shared by the reports."""

from ecopulse.functions.metrics import exact_mean, flag_sum, pct, ratio
from ecopulse.functions.periods import Period, in_period, live, ts_lit
from ecopulse.functions.text import email_key, non_blank, search_term

__all__ = [
    "Period", "in_period", "live", "ts_lit",
    "exact_mean", "flag_sum", "pct", "ratio",
    "email_key", "non_blank", "search_term",
]
