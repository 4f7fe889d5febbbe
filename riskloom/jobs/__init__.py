"""Batch jobs: each reads its input, applies operators and writes all outputs of the run."""
