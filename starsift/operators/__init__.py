"""Reusable DataFrame operators: cleaning, sampling, ranking and skew-tolerant joins."""
