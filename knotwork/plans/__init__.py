"""Batch jobs that chain operators and publish the results to the given output paths."""
