"""Documents with nearly equal word n-grams, by a grouped prefix join.

A document is the set of its distinct runs of three words. All sets are put into one order, rare runs first. What
two sets lack of each other can only break so many pairs of neighbours in that order, so two sets that share 90 %
of their union must have a pair of neighbours in common among their first fifths, their prefixes. Pairs of
neighbours tell documents apart far better than single runs, which many unrelated texts share.

1. A fixed table of counters, summed over all texts, tells common runs from rare ones. It only sets the order, so
   its collisions cost time and never a link.
2. Documents with equal prefixes and sizes become one group.
3. Groups that share entries of their prefixes are candidates if they share as many as a link needs. Entries
   held by more than ``FEW`` groups are not paired up: rare runs come first, so such groups are families of near
   copies, and all groups of the entry stay candidates of each other.
4. Candidates are expanded to their different sets, and each connected region of them is verified on full sets.
   A region too large for one task is cut into blocks that meet in pairs. Only links that join two components
   are returned, so a region gives fewer links than it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.words import inside, mix, shingle_sets, slices, window_hashes, word_hashes
from ingestflow.operators.graph import connected_components
from ingestflow.session import land
from ingestflow.sources.tables import read_table

FEW = 32
_SLOT_BITS, _PART = 19, 1 << 12
_BLOCK = 1 << 19  # runs of words that one side of a comparison holds


def _slots(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _count_slots(size: int) -> Callable:
    """Task counting its texts' runs in a table of fixed size, returned in parts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
        for batch in slices(batches):
            words, bounds = word_hashes(batch.column("text"), lower=True)
            counts += np.bincount(_slots(window_hashes(words, size)[inside(bounds, size)]), minlength=len(counts))
        parts = counts.reshape(-1, _PART)
        filled = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([parts[i].tobytes() for i in filled], pa.binary())],
                                         names=["part", "counts"])

    return run


def _add_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()),
                                      pa.array([c.tobytes() for c in total.values()], pa.binary())], names=["part", "counts"])


def commonness(texts: DataFrame, size: int) -> np.ndarray:
    """For each slot of the counter table, how far it stands out of the noise, on a logarithmic scale to 255.

    The table has half a million counters whatever the number of texts, so it is brought to the driver.
    """
    schema = "part long, counts binary"
    summed = texts.mapInArrow(_count_slots(size), schema).repartition("part").mapInArrow(_add_parts, schema)
    counts = np.zeros((1 << _SLOT_BITS) // _PART * _PART, dtype=np.int64).reshape(-1, _PART)
    for part, held in summed.collect():
        counts[part] = np.frombuffer(held, np.int64)
    counts, usual = counts.reshape(-1), float(np.median(counts))
    above = np.maximum(counts - usual, 0) / (3 * usual ** 0.5 + 1)
    return np.minimum(8 * np.log2(1 + np.floor(above)), 255).astype(np.uint8)


def _most_broken(n, percent: int):
    """How many pairs of neighbours a similar set can break at most, in the order of a set of ``n`` runs."""
    return 2 * (100 - percent) * n // 100


def _prefixes(common: np.ndarray, size: int, percent: int) -> Callable:
    """Task giving each text's set size, 128-bit content hash and prefix. Sets so small that any difference breaks
    a link have no prefix."""
    salts = mix(np.arange(1, 3, dtype=np.uint64))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, value = shingle_sets(batch.column("text"), size)
            n = np.bincount(row, minlength=batch.num_rows)
            first, some = np.cumsum(n) - n, n > 0
            content = np.zeros((2, batch.num_rows), dtype=np.uint64)
            for k in range(2 if len(row) else 0):
                content[k, some] = np.add.reduceat(mix(value ^ salts[k]), first[some])
            value = value[np.lexsort((value, common[_slots(value)], row))]
            length = np.where(100 * n >= percent * (n + 1), _most_broken(n, percent) + 1, 0)
            at = np.flatnonzero(np.arange(len(value)) - first[row] < length[row])
            prefix = mix(value[at] * np.uint64(3) ^ value[at + 1]) if len(at) else value[:0]
            edges = pa.array(np.append(0, np.cumsum(length)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *[pa.array(c.view(np.int64)) for c in content],
                 pa.ListArray.from_arrays(edges, pa.array(prefix.view(np.int64)))],
                names=["doc_id", "n_shingles", "content_a", "content_b", "prefix"])

    return run


def _candidates(groups: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links between groups whose connected regions hold every pair of groups that may be similar."""
    entries = groups.select("group", "n_shingles", F.explode("prefix").alias("entry")).repartition("entry")
    held = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("holders"), F.min("group").alias("least")).filter("holders > 1")
    entries = land(entries.join(held, "entry"), "ngram-join")
    few = entries.filter(F.col("holders") <= FEW)
    one, other = (few.select("entry", F.col("group").alias(x), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    shared = one.join(other, "entry").filter("a < b").groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("common"))
    # With the fewest runs in common that make a link, `lacks` of each set's runs are missing in the other.
    both = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    lacks = {x: F.col(f"n_{x}") - both for x in "ab"}
    left = [F.floor(2 * (100 - percent) * F.col(f"n_{x}") / 100) + 1 - 2 * lacks[x] - lacks[y] for x, y in ("ab", "ba")]
    pairs = shared.filter((lacks["a"] >= 0) & (lacks["b"] >= 0) & (F.col("common") >= F.least(*left)))
    families = entries.filter((F.col("holders") > FEW) & (F.col("group") != F.col("least")))
    return pairs.select("a", "b").unionByName(families.select(F.col("least").alias("a"), F.col("group").alias("b")))


def _full_sets(size: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, value = shingle_sets(batch.column("text"), size)
            ends = np.cumsum(np.bincount(row, minlength=batch.num_rows))[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("region"), batch.column("blocks"),
                 pa.array([x.tobytes() for x in np.split(value, ends)], pa.binary())], names=["doc_id", "region", "blocks", "runs"])

    return run


def joining_links(sets: list[np.ndarray], component: np.ndarray, block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that join two components; pairs within one block count only if it is alone.

    ``component`` numbers the components at the start and is changed in place.
    """
    sizes = np.array([len(x) for x in sets])
    first, across = np.cumsum(sizes) - sizes, block.min() != block.max()
    run = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own, links = np.zeros(run.max() + 1, dtype=bool), []
    for i in range(len(sets) - 1):
        after = slice(i + 1, None)
        open_ = (component[after] != component[i]) & (not across or block[after] != block[i])
        if not open_.any():
            continue
        mine = run[first[i]:first[i] + sizes[i]]
        own[mine] = True
        both = np.add.reduceat(own[run[first[i + 1]:]], first[after] - first[i + 1], dtype=np.int64)
        own[mine] = False
        similar = open_ & (100 * both >= percent * (sizes[i] + sizes[after] - both))
        joined, one = np.unique(component[after][similar], return_index=True)
        links += [(i, int(j)) for j in np.flatnonzero(similar)[one] + i + 1]
        component[np.isin(component, joined)] = component[i]
    return links


def _verify(percent: int) -> Callable:
    def run(rows: pa.Table) -> pa.Table:
        doc, block = rows.column("doc_id").to_numpy(), rows.column("block").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("runs").to_pylist()]
        links = np.array(joining_links(sets, np.arange(len(doc)), block, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": doc[links[:, 0]], "b": doc[links[:, 1]]})

    return run


def similar_documents(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs`` (``doc_id`` long, ``text``).

    Two documents are linked when their sets of ``size``-word runs share ``percent`` percent of their union;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included. A text with
    fewer words is one run; null and wordless texts have none and are linked with nothing. Rows that repeat a
    ``doc_id`` are judged each by its own text. A row without ``doc_id`` links nothing; it shows the component of
    a document with the same set, or null. Other columns are ignored.
    """
    if not 80 <= percent <= 100:
        raise ValueError("prefixes are long enough for similarities from 80 to 100 percent only")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = land(texts.mapInArrow(
        _prefixes(commonness(texts, size), size, percent),
        "doc_id long, n_shingles long, content_a long, content_b long, prefix array<long>").withColumns(
        {"prefix_a": F.when(F.size("prefix") > 0, F.xxhash64("prefix")).otherwise(F.col("content_a")), "prefix_b": F.xxhash64(F.lit(1), "prefix")}), "ngram-join")
    content, alike = ["content_a", "content_b", "n_shingles"], ["prefix_a", "prefix_b", "n_shingles"]
    named = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = land(named.groupBy(*content).agg(F.min("doc_id").alias("class"), *[F.first(c).alias(c) for c in alike[:2]]), "ngram-join")

    groups = land(classes.groupBy(*alike).agg(F.min("class").alias("group")), "ngram-join")
    speakers = named.select("doc_id", "n_shingles", "prefix").join(
        groups.select(F.col("group").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "group")
    regions = connected_components(_candidates(speakers, percent), "a", "b").withColumnRenamed("node", "group")
    members = classes.join(groups, alike).join(regions, "group", "left").select(
        "class", "n_shingles", F.coalesce("component", "group").alias("region"))
    blocks = members.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.ceil(F.sum("n_shingles") / _BLOCK).cast("int").alias("blocks")).filter("n > 1")
    members = land(members.join(blocks, "region").select(F.col("class").alias("doc_id"), "region", "blocks"), "ngram-join")

    block, other = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = texts.join(members, "doc_id").mapInArrow(
        _full_sets(size), "doc_id long, region long, blocks int, runs binary").filter(
        F.length("runs") > 0).select("*", block.alias("block")).select("*", other.alias("with"))
    links = land(met.groupBy("region", F.least("block", "with"), F.greatest("block", "with")).applyInArrow(
        _verify(percent), "a long, b long"), "ngram-join")
    component = connected_components(links, "a", "b").withColumnRenamed("node", "class")

    known = classes.select(*content, "class").join(component, "class", "left").select(
        *content, F.coalesce("component", "class").alias("component_id"))
    return signed.select("doc_id", *content).join(known, content, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the ``documents`` table with the component of its links at 90 % similarity."""
    return similar_documents(read_table(spark, folder, "documents"))
