"""Batch jobs that load, merge and publish data, with steps ordered so they can be safely rerun."""
