"""Default dates for the reported business year. Jobs that use them accept them as arguments."""

from datetime import date

# Last day of the business year and the default as-of date for reports.
YEAR_END = date(2024, 6, 30)

# First day of the last quarter. Models are trained on earlier orders and evaluated on later ones.
LAST_QUARTER_START = date(2024, 4, 1)
