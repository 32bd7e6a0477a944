"""Batch jobs. Each takes a session, an input directory and an optional output directory, and returns its main table.

With an output directory, stages such as the dataset are persisted there and reused by later jobs. Without one,
a job uses a temporary directory on shared storage that exists for the lifetime of the application.
"""
