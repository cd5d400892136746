"""Idempotent batch jobs with caller-specified input and output paths."""
