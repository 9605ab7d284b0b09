"""Sinks: the log as OCEL 2.0 tables, OCEL 2.0 records and the OCEL 1.0 view."""
