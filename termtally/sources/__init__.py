"""Scans of the schedule tables and raw exports, and the text layouts of
saved aggregates and reports."""
