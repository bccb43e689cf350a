"""Reusable DataFrame operators: numbering, ranking, dedupe, statistics,
neighbours, splits, scaling, encoding and linear models."""
