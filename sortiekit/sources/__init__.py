"""Readers and sinks: mission tables, CSV export lines, the anomaly report file and
the serving table."""
