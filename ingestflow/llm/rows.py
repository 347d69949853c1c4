"""Small helpers for joining results back to a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until ``table`` has no column of that name in any letter case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and all rows without a ``doc_id``.

    A result that goes by id says nothing about a row without one, so no such row is dropped.
    """
    named = docs.join(ids, "doc_id", "left_semi").select(*docs.columns)
    return named.unionByName(docs.filter("doc_id is null"))
