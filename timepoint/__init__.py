"""Timetable analytics on Spark: audit, warehouse, crowding risk, coverage and routing for GTFS feeds."""

__version__ = "0.1.0"
