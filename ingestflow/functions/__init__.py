"""Column expressions shared by the operators and jobs."""

from ingestflow.functions import ids, json, text, time

__all__ = ["ids", "json", "text", "time"]
