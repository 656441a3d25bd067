"""Business vocabularies and defaults shared by every job.

These values define what the cleaned data may contain, so they must stay
exactly as written here.
"""

from __future__ import annotations

import datetime as _dt

# The nine merchant categories, in their canonical spelling.
CATEGORIES = (
    "Dining",
    "Travel",
    "Fuel",
    "Shopping",
    "Entertainment",
    "Grocery",
    "Electronics",
    "Healthcare",
    "Lifestyle",
)

# Known category misspellings, keyed by the lower-cased, stripped raw value.
CATEGORY_TYPOS = {
    "diningg": "Dining",
    "travel": "Travel",
    "fuel": "Fuel",
    "shoping": "Shopping",
    "electronic": "Electronics",
}

# Customer income bands, lowest to highest.
INCOME_BANDS = ("Low", "Lower-Mid", "Mid", "Upper-Mid", "High")

# Business window of the extract, both ends inclusive.
WINDOW_START = _dt.date(2025, 8, 1)
WINDOW_END = _dt.date(2026, 7, 31)

# Default parameters of the analytics jobs.
MARGIN_RATE = 0.15
RECENT_DAYS = 90
IQR_MULTIPLIER = 3.0
REVENUE_DROP_PCT = -30.0
REDEMPTION_DROP_PCT = -25.0
MIN_ENGAGED_FOR_WEAKEST = 30
CURRENCY = "INR"

UNKNOWN = "Unknown"
UNSEGMENTED = "Unsegmented"
