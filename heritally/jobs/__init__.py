"""Batch jobs that apply operators and write the results to caller-specified directories."""
