"""Readers, declared schemas, the calendar and the sinks."""
