"""Batch jobs. Each takes its inputs and a ``Store``, and publishes its output tables as a single version."""
