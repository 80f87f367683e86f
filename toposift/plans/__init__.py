"""Batch jobs that read input paths and publish tables to an output folder."""
