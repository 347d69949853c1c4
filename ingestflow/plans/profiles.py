"""The user-profile preset: schemas, the response-to-record mapping, and the shared derivations.

Data flow of the workload:

    profile_responses --unwrap, check, flatten, id--> 12-field record --JSON--> topic users_created
    users_created --decode, validate key, latest per id--> created_users (11 fields, keyed by id)

Tables read by the jobs (all Parquet, in one folder): ``producer_runs``, ``profile_responses``,
``produce_attempts``, ``profile_messages`` (the topic archive), ``created_users`` and ``stream_commits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions.json import path_text, string_schema
from ingestflow.functions.text import format_address
from ingestflow.operators import quality, records
from ingestflow.operators.compute import evaluate_once, spread
from ingestflow.operators.messages import ORDER, decode_json, distinct_positions, encode_json, on_topic
from ingestflow.functions import ids
from ingestflow.session import use_last_duplicate_json_key
from ingestflow.sources.tables import read_table

TOPIC = "users_created"
BUDGET_SECONDS = 180  # a producer run handles requests started within this many seconds of its start
FETCH_TIMEOUT_SECONDS = 2.5

# The 15 leaves the producer reads from the first profile of a response, in the order they are checked.
REQUIRED_PATHS = [
    "gender", "name.first", "name.last",
    "location.street.number", "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode",
    "email", "login.username", "dob.date", "registered.date", "phone", "picture.medium",
]

# The record on the wire (12 fields) and in the table (11 fields: dob travels but is not stored).
RECORD_FIELDS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
                 "dob", "registered_date", "phone", "picture"]
STORED_FIELDS = [f for f in RECORD_FIELDS if f != "dob"]
CONTENT_FIELDS = STORED_FIELDS[1:]  # the ten fields compared between versions of a profile

RECORD_SCHEMA = string_schema(RECORD_FIELDS)
STORED_SCHEMA = string_schema(STORED_FIELDS)


def record_mapping(first: str = records.FIRST) -> dict:
    """Output field to source leaf, in wire order (without ``id``, which is assigned separately)."""
    v = F.col(first)
    return {
        "first_name": "name.first",
        "last_name": "name.last",
        "gender": "gender",
        "address": format_address(*[path_text(v, f"location.{p}")
                                    for p in ("street.number", "street.name", "city", "state", "country")]),
        "post_code": "location.postcode",
        "email": "email",
        "username": "login.username",
        "dob": "dob.date",
        "registered_date": "registered.date",
        "phone": "phone",
        "picture": "picture.medium",
    }


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def distinct_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses, each request once (rows sharing a request_id are copies)."""
    return load(spark, folder, "profile_responses").dropDuplicates(["request_id"])


def distinct_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses, each request once, with ``has_body`` in place of the body, which is not shuffled."""
    landed = load(spark, folder, "profile_responses")
    return landed.withColumn("has_body", F.col("body").isNotNull()).drop("body").dropDuplicates(["request_id"])


def distinct_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Produce attempts, each attempt once (rows sharing an attempt_id are copies)."""
    return load(spark, folder, "produce_attempts").dropDuplicates(["attempt_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Unwrap each response once and name its reject reason (NULL when accepted).

    Keeps the response columns, ``n_results``, the first profile ``_first`` and ``reject_reason``. The
    body is parsed once per row; later filters on the reason do not parse it again.
    """
    use_last_duplicate_json_key(responses.sparkSession)
    unwrapped = records.unwrap_results(responses, body="body", array_path="results")
    classified = evaluate_once(unwrapped, {"reject_reason": quality.response_reject_reason(REQUIRED_PATHS)})
    return classified.drop(records.DOC)


def classified_responses(responses: DataFrame, keep: tuple[str, ...] = ("request_id", "run_id")) -> DataFrame:
    """Classify raw landed responses, then count each request once.

    The de-duplication runs after the body has been reduced to its first profile, so the shuffle moves
    the small profile rather than the whole response.
    """
    c = classify_responses(spread(responses.select(*keep, "body", "error"), keys=["request_id"]))
    return c.select(*keep, "n_results", records.FIRST, "reject_reason").dropDuplicates(["request_id"])


def flatten_accepted(classified: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Accepted responses as flat records (no id yet): ``keep`` columns plus the 11 mapped fields."""
    accepted, _ = quality.split_bad_records(classified)
    return records.flatten_record(accepted, records.FIRST, record_mapping(), keep=keep)


def with_seeded_id(flat: DataFrame, seed: str = "request_id") -> DataFrame:
    """A repeatable id per record, derived from the request id."""
    return records.assign_id(flat, "id", seed=seed, namespace="user:")


def with_random_id(flat: DataFrame) -> DataFrame:
    """A fresh random version 4 id per record."""
    return records.assign_id(flat, "id")


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "profile_messages")


def decoded_messages(spark: SparkSession, folder: str, fields: list[str] | None = None,
                     topic: str | None = TOPIC) -> DataFrame:
    """Distinct messages of the topic with the record fields decoded, plus ``key_status`` and ``id_norm``.

    ``parsed`` says whether the value was one JSON object; ``id`` is the raw id text.
    """
    fields = fields or RECORD_FIELDS
    # Decoded before copies are removed: the shuffle carries the fields a job uses, not the payload.
    dec = distinct_positions(decode_json(on_topic(topic_archive(spark, folder), topic), fields))
    return dec.withColumn("key_status", ids.key_status(F.col("id"))).withColumn(
        "id_norm", ids.normalized_key(F.col("id")))


def valid_messages(spark: SparkSession, folder: str, fields: list[str] | None = None,
                   topic: str | None = TOPIC) -> DataFrame:
    """Decoded messages whose id is a UUID, with ``id_norm`` the lower-case key."""
    return decoded_messages(spark, folder, fields, topic).filter(F.col("key_status") == ids.VALID)


def latest_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per lower-case id, the fields of its greatest valid message by (timestamp, partition, offset)."""
    from ingestflow.operators.tables import latest_by_key

    valid = valid_messages(spark, folder, STORED_FIELDS)
    cols = [F.col("id_norm").alias("id"), *[F.col(f) for f in CONTENT_FIELDS], *[F.col(c) for c in ORDER]]
    return latest_by_key(valid.select(*cols), "id", ORDER)


def stored_users(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "created_users")



def profile_pipeline(responses: DataFrame, seeded: bool = True) -> DataFrame:
    """End to end as one DataFrame transform: landed responses in, the current 11-column user table out.

    Unwrap the first profile, drop rejected responses, flatten and id the record, encode it as the JSON
    message, decode it against the stored schema, check the key and keep the latest row per id (the
    request id orders rows of one id). ``seeded`` gives repeatable ids from the request id.
    """
    from ingestflow.operators.tables import latest_by_key

    classified = classified_responses(responses, keep=("request_id",))
    flat = flatten_accepted(classified)
    with_id = with_seeded_id(flat) if seeded else with_random_id(flat)
    messages = encode_json(with_id, RECORD_FIELDS, keep=["request_id"])
    decoded = decode_json(messages, STORED_FIELDS, keep=["request_id"])
    checked = quality.validate_key(decoded, key="id")
    valid, _ = quality.split_by_key(checked)
    rows = valid.withColumn("id", F.col("id_norm"))
    return latest_by_key(rows, "id", ["request_id"], columns=STORED_FIELDS).select(*STORED_FIELDS)
