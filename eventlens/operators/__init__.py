"""Operators: DataFrame-to-DataFrame building blocks for the jobs in ``eventlens.plans``."""
