"""Mix sources to target weights: blocks of equal size, shared out by Sainte-Lague apportionment.

Each source has a target: its weight's share of all words, but at most ``most`` times its own size; what the
cap cuts off goes to the other sources by weight. Targets become whole numbers of equal blocks of words by
Sainte-Lague: seat after seat goes to the source with the highest quotient ``target / (2 * seats + 1)``. Every
seat up to a safe lower bound is given at once, and only the few contested quotients are ranked.

A source's documents are dealt into shards by a seeded hash and laid end to end there in seeded order. A
source's blocks are apportioned to its shards in the same way, and each shard gives its first blocks, starting
over when it owes more than it holds. Equal inputs and seeds give equal mixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.llm.rows import unused_name
from ingestflow.session import land
from ingestflow.sources.tables import read_table

_WORDS, _SPACES = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]*"


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``size`` and ``weight``; targets sum up to all sizes.

    With the sources ordered by the word count per weight at which their cap is reached, the level that the
    uncapped ones share is the highest of the levels that follow from capping all sources before each.
    """
    cap = F.col("size") * most
    order = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = F.sum("size").over(every) - F.coalesce(F.sum(cap).over(order), F.lit(0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(order), F.lit(0))
    return (sizes.withColumn("_level", left / weight).withColumn("_level", F.max("_level").over(every))
            .withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.col("_level"))).drop("_level"))


def apportion(parties: DataFrame, key: str, target: str, seats: Column, within: tuple[str, ...] = ()) -> DataFrame:
    """``(*within, key, blocks)``: Sainte-Lague seats for each party of each group.

    ``seats`` is the number to give away, equal on all rows of a group. A party's exact share, less what a
    divisor can move it, is given at once; the quotients from there on compete.
    """
    group = Window.partitionBy(*within)
    shared = parties.select(
        *within, key, F.col(target).cast("double").alias("_t"), seats.cast("long").alias("_seats"),
        F.sum(F.col(target).cast("double")).over(group).alias("_all"), F.count(F.lit(1)).over(group).alias("_n"))
    share = F.when(F.col("_all") > 0, F.col("_t") * F.col("_seats") / F.col("_all")).otherwise(0.0)
    moves = F.when(F.col("_seats") > 0, share * F.col("_n") / (2 * F.col("_seats"))).otherwise(0.0) + 0.5
    given = shared.select("*", F.greatest(F.lit(0), F.floor(share - moves)).cast("long").alias("_sure"),
                          F.ceil(share + moves).cast("long").alias("_most"))
    given = given.withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    rivals = given.select("*", F.explode(F.sequence("_sure", "_most")).alias("_k"))
    order = group.orderBy(F.desc(F.col("_t") / (2 * F.col("_k") + 1)), key, "_k")
    won = (F.row_number().over(order) <= F.col("_open")) & (F.col("_t") > 0)
    return rivals.select("*", won.cast("long").alias("_won")).groupBy(*within, key).agg(
        (F.first("_sure") + F.sum("_won")).alias("blocks"))


def mix_sources(docs: DataFrame, weight: Column, most: int = 3, block: int = 16, shard: int = 500_000,
                seed: int = 7) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for each row of ``docs``, in words.

    ``weight`` is a positive number computed from ``place``, the source's rank from 1 by code point with null
    last. ``taken`` counts the words that the mix takes from the document, repeats included; it is at most
    ``most`` times ``size``, and a source's sum is within about a ``block`` of its target. Null and wordless
    texts have size 0 and give nothing. ``shard`` is about how many words one task lays in order.
    """
    counted = land(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0))
                               .cast("long").alias("size")), "mixing")
    sources = counted.groupBy("source").agg(F.sum("size").alias("size")).withColumn(
        "place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    aims = source_targets(sources.withColumn("weight", weight), most)
    total = F.sum("size").over(Window.partitionBy())
    aims = aims.withColumn("_total", F.round(total / block))
    blocks = apportion(aims, "place", "target", F.col("_total"))
    plan = land(aims.join(blocks, "place").select(
        F.col("source").alias("_source"), "place", F.col("size").alias("source_size"), "target", "blocks",
        F.ceil(F.greatest(F.col("size"), F.lit(1)) / shard).alias("_shards")), "mixing")

    dealt = counted.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_shards")))
    shards = dealt.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
    owed = apportion(shards, "shard", "shard_size", F.col("blocks"), ("place",)).join(
        shards.drop("blocks"), ["place", "shard"]).select(
        "place", "shard", "shard_size", F.least(F.col("blocks") * block, F.col("shard_size") * most).alias("owed"))
    row = Window.partitionBy("place", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    before = F.sum("size").over(row.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("owed") / F.col("shard_size"))).otherwise(0)
    rest = F.col("owed") - F.col("_rounds") * F.col("shard_size") - F.col("_before")
    return (dealt.withColumn("_before", before).join(owed, ["place", "shard"]).withColumn("_rounds", rounds)
            .select("doc_id", "size", "source_size", "target",
                    (F.col("_rounds") * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size")))
                    .cast("long").alias("taken")))


def rising_weights() -> Column:
    """Weights 1, 2 and 3 in turn, by the source's place."""
    return (F.col("place") - 1) % 3 + 1


def mixed_documents(docs: DataFrame, weight: Column, most: int = 3) -> DataFrame:
    """``docs`` as the mix gives them: each document as many times as it is taken whole, and what is taken
    beyond that as one more copy, whose ``text`` ends after so many words.

    At most one document of each shard is cut. It can be most of its source, so it is neither left out nor
    given whole. Columns other than ``text`` stay as they are, whatever their names. Documents without a ``doc_id``
    give nothing; rows that repeat one all go by the largest share among them.
    """
    taken_id, share, copy = (unused_name(docs, c) for c in ("taken_id", "share", "copy"))
    taken = mix_sources(docs.select("doc_id", "source", "text"), weight, most).filter("taken > 0").select(
        F.col("doc_id").alias(taken_id), F.struct(
            F.floor(F.col("taken") / F.col("size")).cast("int").alias("whole"),
            (F.col("taken") % F.col("size")).cast("int").alias("rest")).alias(share))
    copies = taken.groupBy(taken_id).agg(F.max(share).alias(share))
    whole, rest = F.col(share)["whole"], F.col(share)["rest"]
    spaced_words = F.regexp_extract_all("text", F.lit(_SPACES + _WORDS), F.lit(0))
    begin = F.array_join(F.slice(spaced_words, F.lit(1), rest), "")
    return (docs.join(copies, F.col("doc_id") == F.col(taken_id))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), whole + (rest > 0).cast("int"))))
            .withColumn("text", F.when(F.col(copy) > whole, begin).otherwise(F.col("text")))
            .select(*docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each row of the ``documents`` table a mix takes whose sources weigh 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, folder, "documents"), rising_weights())
