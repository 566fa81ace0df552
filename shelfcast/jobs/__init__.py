"""Batch jobs that read the input tables, write to an output directory and return a report."""
