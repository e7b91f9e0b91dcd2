"""Metric operators: DataFrame functions from telemetry tables to result sets."""
