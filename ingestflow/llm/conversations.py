"""Collapse logged snapshots of conversations to the longest ones, and render those as chat text.

A chat service logs a conversation again after every turn, so most logged conversations are beginnings of
longer ones. Each turn's hash covers its number, role and text; the exclusive-or of the hashes up to a turn is
the hash of that beginning. A conversation is dropped by an anti-join when the hash of its whole is the hash of
a beginning of another one; of equal conversations the smallest id stays.

Long conversations are hashed, compared and rendered in blocks of turns, so only the finished text of one gathers in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.session import land
from ingestflow.sources.tables import read_table

BLOCK = 512
_KEYS = ("a", "b")


def _block() -> Column:
    return F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(2 ** 62)).alias("part")


def beginnings(turns: DataFrame) -> DataFrame:
    """``(conv_id, a, b, whole)``: the 128-bit hash of each conversation up to each of its turns."""
    hashed = turns.select("conv_id", "turn", _block(), *[
        F.xxhash64(F.lit(k), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(k)
        for k in _KEYS]).distinct()
    xor = [F.bit_xor(k).alias(k) for k in _KEYS]
    steps = hashed.groupBy("conv_id", "part", "turn").agg(*xor)
    blocks = steps.groupBy("conv_id", "part").agg(*xor)
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv_id", "part", *[
        F.coalesce(F.bit_xor(k).over(before), F.lit(0)).alias(f"_{k}") for k in _KEYS],
        (F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("part"))) == 1).alias("_last"))
    inside = Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_last("turn"))
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("conv_id", "part", *[F.bit_xor(k).over(so_far).alias(k) for k in _KEYS],
                        F.lead(F.lit(True)).over(inside).isNull().alias("_end")).join(
        carried, ["conv_id", "part"]).select(
        "conv_id", *[F.col(k).bitwiseXOR(F.col(f"_{k}")).alias(k) for k in _KEYS],
        (F.col("_end") & F.col("_last")).alias("whole"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no beginning of another; one of each set of equal ones."""
    hashes = land(beginnings(turns), "conversations")
    wholes = hashes.filter("whole").groupBy(*_KEYS).agg(F.min("conv_id").alias("conv_id"))
    return wholes.join(hashes.filter("not whole").select(*_KEYS).distinct(), list(_KEYS), "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, text)``: the longest conversations in chat markup, in order of ``turn``, one row each.

    ``turns`` has one row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Rows repeated exactly count once;
    turns with equal numbers are ordered by role and text; turns without a number come last. A null role or text
    renders as empty. Turns without a ``conv_id`` belong to no conversation and are left out. Other columns are ignored.
    """
    kept = turns.join(longest_conversations(turns), "conv_id", "left_semi")
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    spoken = kept.select("conv_id", _block(), F.struct("turn", role, text).alias("said"))
    parts = spoken.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("said")).select(
        "conv_id", F.struct("part", F.size("said").alias("n"), F.array_join(F.transform("said", lambda t: F.concat(
            F.lit("<|im_start|>"), t.role, F.lit("\n"), t.text, F.lit("<|im_end|>\n"))), "").alias("text")).alias("part"))
    return parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        "conv_id", F.aggregate("parts", F.lit(0), lambda n, p: n + p.n).alias("n_turns"),
        F.array_join("parts.text", "").alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The ``conversations`` table as chat text, snapshots collapsed."""
    return render_conversations(read_table(spark, folder, "conversations"))
