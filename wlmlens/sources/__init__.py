"""Telemetry sources."""

from wlmlens.sources.telemetry import drop_repeats, load, read_telemetry, read_telemetry_jdbc

__all__ = ["drop_repeats", "load", "read_telemetry", "read_telemetry_jdbc"]
