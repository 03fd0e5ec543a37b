"""DataFrame transformations.

All of them rely on two facts about data volume. The number of records per currency and date is
unbounded, so they are pre-aggregated before any shuffle or split into time buckets. After that, each
currency has one row per date, so a per-currency window or array is bounded by the number of dates,
however skewed the input.
"""
