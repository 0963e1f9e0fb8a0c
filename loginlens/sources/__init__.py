"""Schemas, readers and writers for all tables used by the jobs."""
