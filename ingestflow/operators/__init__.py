"""Reusable DataFrame steps; none of them collects rows to the driver."""
