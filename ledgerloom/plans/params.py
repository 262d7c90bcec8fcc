"""Default run parameters of the reports and maintenance jobs.

Reports look back from a run instant. Scheduled runs pass their own; without
one, jobs use ``DEFAULT_AS_OF``, the close of the history the warehouse was
built and checked against (its last order day ends 2024-04-29).
"""

DEFAULT_AS_OF = "2024-04-30 00:00:00"
DEFAULT_CUSTOMER_AT = "2024-04-15 12:00:00"
DEFAULT_PRODUCT_DAY = "2024-04-15"
DEFAULT_FORECAST_DAY = "2024-04-23"
DEFAULT_RETURN_AS_OF = "2024-04-16 00:00:00"
FUNNEL_DAYS = 14
TOP_DAYS = 7
TOP_K = 5
TOP_VIEWED_K = 10
FRESHNESS_DAYS = 2
