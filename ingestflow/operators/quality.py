"""Bad-record handling: name one reason per rejected row and split accepted from rejected.

A record is never dropped silently and never fails a job: it lands on exactly one side of a split.
Callers that write both sides should classify once, write or persist the classified rows, and filter
that result, so the (costly) parsing behind the reason runs once per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.functions import ids
from ingestflow.operators.records import DOC, FIRST, missing_path

FETCH_ERROR = "fetch_error"
INVALID_JSON = "invalid_json"
NO_RESULTS = "no_results"
MISSING = "missing:"


def response_reject_reason(
    required: Sequence[str],
    body: str = "body",
    error: str = "error",
) -> Column:
    """Why an unwrapped response (see :func:`records.unwrap_results`) cannot become a record, or NULL.

    The first that applies: ``fetch_error`` (error or body NULL), ``invalid_json`` (body is not one JSON
    object), ``no_results`` (the results array is absent, not an array or empty), ``missing:<path>``
    (first required path absent from element 0).
    """
    missing = missing_path(F.col(FIRST), required)
    return (
        F.when(F.col(error).isNotNull() | F.col(body).isNull(), F.lit(FETCH_ERROR))
        .when(F.col(DOC).isNull(), F.lit(INVALID_JSON))
        .when(F.coalesce(F.col("n_results"), F.lit(0)) == 0, F.lit(NO_RESULTS))
        .when(missing.isNotNull(), F.concat(F.lit(MISSING), missing))
    )


def split_bad_records(df: DataFrame, reason: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` by whether ``reason`` is NULL; together they are exactly the input."""
    return df.filter(F.col(reason).isNull()), df.filter(F.col(reason).isNotNull())


def validate_key(df: DataFrame, key: str = "id", status: str = "key_status",
                 normalized: str = "id_norm") -> DataFrame:
    """Add ``key_status`` (valid, null_key, invalid_key) and the lower-case key for valid rows.

    A NULL key is rejected as ``null_key`` rather than vanishing from both sides of a filter.
    """
    k = F.col(key)
    return df.withColumn(status, ids.key_status(k)).withColumn(normalized, ids.normalized_key(k))


def split_by_key(df: DataFrame, status: str = "key_status") -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` rows of :func:`validate_key`."""
    return df.filter(F.col(status) == ids.VALID), df.filter(F.col(status) != ids.VALID)
