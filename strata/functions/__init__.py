"""Column functions: rounding, text parsing, dates, binning and recoding."""
