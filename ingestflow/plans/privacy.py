"""Keep no more personal data than needed: erase users on request, strip responses to what the producer reads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions import ids as uuids
from ingestflow.functions.json import variant_path
from ingestflow.operators import records
from ingestflow.operators.compute import evaluate_once, spread
from ingestflow.plans import profiles as P
from ingestflow.session import land, new_job_dir
from ingestflow.sources.tables import table_path

# Any UUID inside a text, also where one begins inside another.
UUID_INSIDE = r"(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))"
STORES = ("created_users", "produce_attempts", "profile_responses", "profile_messages")


def ids_in_bytes(value: Column) -> Column:
    """Every UUID that stands in ``value`` (binary) as ASCII text, in lower case; other bytes may be anything."""
    text = F.lower(F.decode(F.coalesce(value, F.lit(b"")), "ISO-8859-1"))
    return F.regexp_extract_all(text, F.lit(UUID_INSIDE), F.lit(1))


def records_of_users(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """Per table, the keys of the rows held under the given ``ids`` (column ``id``, lower case)."""
    attempts = tables["produce_attempts"].select("attempt_id", "request_id", F.lower("profile_id").alias("id"))
    attempts = attempts.join(ids, "id", "left_semi")
    held = F.array_union(ids_in_bytes(F.col("key")), ids_in_bytes(F.col("value")))
    messages = tables["profile_messages"].select("topic", "partition", "offset", F.explode(held).alias("id"))
    users = tables["created_users"].select("id", F.lower("id").alias("_key"))
    return {
        "created_users": users.join(ids.withColumnRenamed("id", "_key"), "_key", "left_semi").select("id"),
        "produce_attempts": attempts.select("attempt_id").distinct(),
        "profile_responses": tables["profile_responses"].select("request_id").join(
            attempts.select("request_id"), "request_id", "left_semi").distinct(),
        "profile_messages": messages.join(ids, "id", "left_semi").select("topic", "partition", "offset").distinct(),
    }


def erase_users(spark: SparkSession, folder: str, ids: Sequence[str] | DataFrame | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Remove all that is held under the given user ids, and list each erased record as ``(store, record)``.

    Erased are the users themselves, their hand-overs to the producer with the responses behind them, and every
    message, on any topic, with such an id anywhere in its key or value, readable or not. ``ids`` are UUIDs in any case,
    as a list or in a column ``id``; by default, as stand-in requests, all known ones that begin with 0. The four tables
    are written anew under ``out_dir``, which can take the place of ``folder``; the job fails if an id is left in them.
    """
    out_dir = out_dir or new_job_dir(spark, "erase_users")
    tables = {name: P.load(spark, folder, name) for name in STORES}
    if ids is None:
        known = tables["created_users"].select("id").unionByName(tables["produce_attempts"].select(F.col("profile_id").alias("id")))
        ids = known.filter(uuids.is_uuid(F.col("id")) & F.col("id").startswith("0"))
    elif not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(i,) for i in ids], "id string")
    ids = land(ids.select(F.lower("id").alias("id")).distinct(), "erase_users")
    erased = {name: land(keys, "erase_users") for name, keys in records_of_users(tables, ids).items()}
    for name, keys in erased.items():
        tables[name].join(keys, keys.columns, "left_anti").select(*tables[name].columns).write.parquet(table_path(out_dir, name))
    left = records_of_users({name: P.load(spark, out_dir, name) for name in STORES}, ids)
    if remaining := [name for name, keys in left.items() if not keys.isEmpty()]:
        raise RuntimeError(f"erased ids are still held in {', '.join(remaining)}")
    return reduce(DataFrame.unionByName, [keys.select(
        F.lit(name).alias("store"), F.concat_ws("/", *[F.col(c).cast("string") for c in keys.columns]).alias("record"))
        for name, keys in erased.items()])


def _kept_fields(first: Column, paths: Sequence[str]) -> Column:
    """An object with only the given paths of ``first``, nulls included; absent paths, and parents of none, are left out."""
    fields, parents = [], dict.fromkeys(p.split(".")[0] for p in paths)
    for name in parents:
        below = [p[len(name) + 1:] for p in paths if p.startswith(f"{name}.")]
        value = F.try_variant_get(first, variant_path(name), "variant")
        if below:
            value = F.when(F.coalesce(*[F.try_variant_get(value, variant_path(b), "variant") for b in below]).isNotNull(),
                           _kept_fields(value, below))
        fields.append(value.alias(name))
    return F.struct(*fields)


def minimise_responses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Strip landed responses of everything that the producer never reads, such as login secrets and national ids.

    A body keeps the 15 fields of its first profile, each with its value and type. A body that is no JSON object
    becomes empty text, and one without profiles an empty object, so each response is accepted or rejected for the
    same reason as before. Other columns stay. The result is a table of responses under ``out_dir``, each request once,
    which the producer's jobs can read in place of the original.
    """
    out_dir = out_dir or new_job_dir(spark, "minimise_responses")
    responses = P.load(spark, folder, "profile_responses")
    parsed = records.unwrap_results(spread(responses, keys=["request_id"]))
    some = F.coalesce(F.col("n_results"), F.lit(0)) > 0
    kept = F.struct(F.when(some, F.array(_kept_fields(F.col(records.FIRST), P.REQUIRED_PATHS))).alias("results"))
    body = (F.when(F.col("body").isNull(), F.lit(None)).when(F.col(records.DOC).isNull(), F.lit(""))
            .otherwise(F.to_json(kept, {"ignoreNullFields": "true"})))
    stripped = evaluate_once(parsed, {"_kept": body})
    # Stripped before copies are removed, so whole bodies are not shuffled again.
    out = stripped.select(*[F.col("_kept").alias("body") if c == "body" else F.col(c) for c in responses.columns])
    out.dropDuplicates(["request_id"]).write.parquet(table_path(out_dir, "profile_responses"))
    return P.load(spark, out_dir, "profile_responses")
