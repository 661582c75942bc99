"""Models trained on timetable data.

Each model is fitted by aggregation and stored as plain tables, so it can have one row per route, is applied with a join,
and is deterministic regardless of input order or partitioning.
"""
