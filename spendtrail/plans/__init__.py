"""Batch jobs that read, transform and publish data."""
