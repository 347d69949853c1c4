"""What is left after crashes and restarts, and how shared steps behave on long or skewed input."""

import os

import pytest
from pyspark.sql import functions as F

from ingestflow.operators import graph
from ingestflow.plans import loader, topic_health
from ingestflow.plans import profiles as P
from ingestflow.streaming import runner


def test_a_half_written_batch_is_written_anew_in_full(spark, tmp_path):
    rows = spark.range(100)
    path = str(tmp_path / "log")
    # Made up for the test: a crashed attempt that left readable files and no marker.
    left = f"{runner.batch_folder(path, 0)}/attempt-crashed"
    rows.filter("id < 10").write.parquet(left)
    os.rename(f"{left}/_SUCCESS", f"{tmp_path}/marker")
    assert runner.read_batches(spark, path, rows.schema).count() == 0
    runner.write_batch(rows, path, 0)
    runner.write_batch(rows, path, 0)
    got = runner.read_batches(spark, path, rows.schema)
    assert sorted(r.id for r in got.collect()) == list(range(100))
    assert got.select("batch_id").distinct().collect() == [(0,)]


def test_no_batch_yet_reads_as_empty(spark, tmp_path):
    assert runner.read_batches(spark, str(tmp_path / "none"), spark.range(1).schema).count() == 0


def test_components_of_a_long_shuffled_chain(spark, monkeypatch):
    written = []
    land = graph.land
    monkeypatch.setattr(graph, "land", lambda df, job: written.append(job) or land(df, job))
    n = 1000
    order = [(i * 389) % n for i in range(n)]
    edges = [*zip(order, order[1:]), (5000, 5000), (None, 3), (2001, 2000)]
    got = graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {(r.node, r.component) for r in got} == {(i, 0) for i in range(n)} | {(2000, 2000), (2001, 2000)}
    assert len(written) <= 30


def test_heavy_hitters_keep_their_error_bounds(spark, folder):
    exact = {r.id: r["count"] for r in P.valid_messages(spark, folder, ["id"]).groupBy(
        F.col("id_norm").alias("id")).count().collect()}
    total = sum(exact.values())
    got = {r.id: r.messages_est for r in topic_health.heavy_hitter_ids_approx(spark, folder).collect()}
    assert {i for i, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[i] >= 0.005 * total and abs(exact[i] - n) <= 0.001 * total for i, n in got.items())


def test_user_table_is_kept_and_other_columns_are_refused(spark, folder):
    name = f"kept_{os.path.basename(folder).replace('.', '_')}"
    stored = loader.ensure_user_table(spark, folder, table=name)
    assert stored.columns == P.STORED_FIELDS
    assert stored.exceptAll(P.stored_users(spark, folder).select(*P.STORED_FIELDS)).count() == 0
    spark.sql(f"ALTER TABLE spark_streams.{name} ADD COLUMNS (more INT)")
    with pytest.raises(ValueError, match="more"):
        loader.ensure_user_table(spark, folder, table=name)
