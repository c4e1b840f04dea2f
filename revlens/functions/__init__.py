"""Column expressions: measure cleaning, division, labels, header and date parsing."""

from revlens.functions.labels import (chart_title, money_label, month_short, month_text,
                                      percent_label, period_label, round_money)
from revlens.functions.measures import (ieee_divide, mean_or_null, revenue_measures,
                                        truncated_units, valid)
from revlens.functions.text import (clean_name, is_date_like_name, parse_revenue_date,
                                    serial_to_timestamp)

__all__ = [
    "chart_title", "clean_name", "ieee_divide", "is_date_like_name", "mean_or_null",
    "money_label", "month_short", "month_text", "parse_revenue_date", "percent_label",
    "period_label", "revenue_measures", "round_money", "serial_to_timestamp",
    "truncated_units", "valid",
]
