"""Batch jobs with input and output paths: the five stages, full runs and run maintenance."""
