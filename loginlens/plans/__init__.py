"""Batch jobs and reports. Each takes a Spark session and the input data directory."""
