"""Reusable DataFrame operators: aggregates, ranking, joins, calendars, splits and sketches."""
