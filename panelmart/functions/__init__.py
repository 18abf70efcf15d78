"""Column expressions shared by every job: text cleaning, month headers, values."""

from panelmart.functions.labels import label_month, month_of_label, normalize_month_label
from panelmart.functions.text import leading_letters, strip_unicode
from panelmart.functions.values import parse_number, stored_value

__all__ = [
    "label_month",
    "leading_letters",
    "month_of_label",
    "normalize_month_label",
    "parse_number",
    "strip_unicode",
    "stored_value",
]
