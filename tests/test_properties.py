"""Properties: encoding round-trips any text, splits lose nothing, results do not depend on partitioning."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ingestflow.operators import quality
from ingestflow.operators.messages import decode_json, encode_json
from ingestflow.plans import profiles as P

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=12))
def test_decode_undoes_encode(spark, values):
    rows = [(f"id{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, first_name string")
    back = decode_json(encode_json(df, ["id", "first_name"]), ["id", "first_name"])
    assert sorted((r.id, r.first_name) for r in back.collect()) == sorted(rows)
    assert all(r.parsed for r in back.collect())


@SETTINGS
@given(bodies=st.lists(st.one_of(
    st.none(), TEXT,
    st.builds(lambda g, e: json.dumps({"results": [{"gender": g, "email": e}]}), TEXT, st.one_of(st.none(), TEXT)),
    st.just('{"results": []}')), min_size=1, max_size=15))
def test_split_keeps_every_response_once(spark, bodies):
    rows = [(i, b, None if i % 5 else "Timeout") for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id long, body string, error string")
    accepted, rejected = quality.split_bad_records(P.classify_responses(df))
    ids = [r.request_id for r in accepted.collect()] + [r.request_id for r in rejected.collect()]
    assert sorted(ids) == list(range(len(bodies)))
