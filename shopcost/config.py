"""Business constants of the costing rules, kept as data so a plant can override them."""

from __future__ import annotations

from dataclasses import dataclass

# Routing process codes: laser cutting and press-brake bending edges of the routing BOM.
LASER_CODE = "MB"
BENDING_CODE = "MC"

# Accounting categories of bought-in hardware, priced per piece; all other categories
# (sheet stock, and a missing category) are priced per kilogram of total weight.
HARDWARE_CATEGORIES = ("F01", "F03", "F05")

# Electricity: summer capacity rate applies to activity weeks 23 to 40; prices include 5% tax.
SUMMER_WEEKS = (23, 40)
SUMMER_RATE = 236.2
NON_SUMMER_RATE = 173.2
TAX_FACTOR = 1.05
DAYS_PER_WEEK = 7

# Meter tariff: meter, plant, multiplier, energy rate, contract capacity, billing days.
# Meters without a contract capacity have no capacity charge.
TARIFF = (
    (1, 1, 40.0, 5.05, None, None),
    (2, 1, 40.0, 5.05, None, None),
    (3, 1, 80.0, 3.33, 99.0, 29.0),
    (4, 1, 80.0, 2.58, 99.0, 34.0),
    (5, 2, 1.0, 5.05, None, None),
    (6, 2, 1.0, 2.58, 14.0, 35.0),
    (7, 2, 80.0, 2.58, 99.0, 35.0),
)
METER_COUNT = 7

# Label given to laser time that reaches no part, so it survives grouping.
UNATTRIBUTED = "None"

# A process of the activity ledger and its label.
LASER, NESTING, BENDING, WELDING = "laser", "nesting", "bending", "welding"


@dataclass(frozen=True)
class DateRange:
    """An inclusive reporting range of naive timestamps, as text 'YYYY-MM-DD HH:MM:SS'."""

    start: str
    end: str


REPORTING_YEAR_2025 = DateRange("2025-01-01 00:00:00", "2025-12-31 23:59:59")
