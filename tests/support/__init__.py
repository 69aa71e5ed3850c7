"""Test helpers: table builders, result comparisons and single-machine reference implementations."""
