"""Idempotent end-to-end jobs that read inputs, validate them and write results."""
