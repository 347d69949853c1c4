"""Record shaping: unwrap an API response, flatten nested leaves, expand and conform structs, assign ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ingestflow.functions import ids
from ingestflow.functions.json import has_path, path_text, single_json_value, starts_like_object, variant_path
from ingestflow.operators.compute import evaluate_once
from ingestflow.session import use_last_duplicate_json_key

DOC = "_doc"
FIRST = "_first"


def unwrap_results(df: DataFrame, body: str = "body", array_path: str = "results") -> DataFrame:
    """Parse ``body`` once and keep only element 0 of its ``array_path`` array.

    Adds ``_doc`` (the body as a VARIANT, NULL unless it is one JSON object), ``n_results`` (length of the
    array, NULL when the body is not an object or the path is not an array) and ``_first`` (element 0 as a
    VARIANT, NULL for an empty array). Later elements are discarded, never exploded.
    """
    use_last_duplicate_json_key(df.sparkSession)
    text = F.col(body)
    # Parse and strictness check once each; the second stage reads only their results.
    staged = evaluate_once(df, {"_parsed": F.try_parse_json(text), "_single": single_json_value(text)})
    doc = F.when(starts_like_object(text) & F.col("_single"), F.col("_parsed"))
    arr = F.try_variant_get(doc, variant_path(array_path), "array<variant>")
    staged = evaluate_once(staged, {DOC: doc, "_arr": arr}).drop("_parsed", "_single")
    a = F.col("_arr")
    return staged.select("*", F.when(a.isNotNull(), F.size(a)).cast("int").alias("n_results"),
                         F.get(a, 0).alias(FIRST)).drop("_arr")


def first_result_json(first: str = FIRST) -> Column:
    """Element 0 as compact JSON text."""
    return F.to_json(F.col(first))


def missing_path(first: Column, required: Sequence[str]) -> Column:
    """The first path of ``required`` absent from ``first`` (a key missing, or a parent NULL or not an
    object), or NULL when all are present; a JSON null leaf counts as present."""
    return F.coalesce(*[F.when(~has_path(first, p), F.lit(p)) for p in required])


def flatten_record(
    df: DataFrame,
    source: str,
    mapping: Mapping[str, str | Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One ``select`` from output names to leaf paths of the VARIANT column ``source``.

    A mapping value is either a dotted path (its leaf as text) or a ready column expression.
    """
    v = F.col(source)
    cols = [
        (path_text(v, spec) if isinstance(spec, str) else spec).alias(name) for name, spec in mapping.items()
    ]
    return df.select(*[F.col(k) for k in keep], *cols)


def expand_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns, keeping the ``keep`` columns."""
    return df.select(*[F.col(k) for k in keep], f"{column}.*")


def conform_columns(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Align ``df`` to ``schema``: its columns in schema order and type, absent ones as typed NULLs.

    Columns the schema does not name are dropped (except ``keep``).
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*[F.col(k) for k in keep if k not in schema.fieldNames()], *cols)


def assign_id(df: DataFrame, name: str = "id", seed: str | None = None, namespace: str = "user:") -> DataFrame:
    """Give each row an id: a fresh random UUID, or a repeatable one from the ``seed`` column."""
    value = ids.random_uuid() if seed is None else ids.seeded_uuid(F.col(seed), namespace)
    return df.withColumn(name, value)
