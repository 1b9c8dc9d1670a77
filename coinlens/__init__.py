"""coinlens: personal-finance ledger analytics on Spark.

Every job works on all users at once.  Per-user questions ("what is my
budget status?") become grouped DataFrame operations keyed by ``user_id``,
and the clock becomes an explicit ``as_of`` argument so results are
repeatable.
"""

DEFAULT_AS_OF = "2025-12-31"
DEFAULT_MONTH = "2025-12"
DEFAULT_DAYS = 30
