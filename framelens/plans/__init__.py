"""Batch jobs for the goal study, applying the generic operators to telemetry frames."""
