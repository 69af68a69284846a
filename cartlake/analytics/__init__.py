"""Business reports over cleaned orders, page views and stock movements."""

from datetime import date

# As-of date for point-in-time reports on an extract: the day after its data ends.
DEFAULT_REPORTING_DATE = date(2026, 3, 23)
