"""Sinks and persistent state: the event log, the published tables and their exports."""
