"""Business constants shared by the jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

# The reporting instant the shop's figures are stated for ("now" of a run).
AS_OF_DATE = date(2026, 9, 15)
AS_OF_TS = datetime(2026, 9, 15, tzinfo=timezone.utc)

# Order statuses the orders contract accepts, compared exactly.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

# The newest inventory count file before the reporting instant: the business
# day a default refresh processes.
LAST_COUNT_FILE = date(2026, 9, 14)

TAX_RATE = "0.08"  # sales tax applied to (subtotal - discount)
SALES_LOOKBACK_DAYS = 30  # window of the sales-velocity estimate
FIRST_RUN_LOOKBACK_DAYS = 90  # extract window when no high-water mark is stored
FRESHNESS_WARN_HOURS = 12
FRESHNESS_ERROR_HOURS = 25
