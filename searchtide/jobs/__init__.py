"""Batch jobs that update a stored table or save reports. Each is safe to interrupt and rerun."""
