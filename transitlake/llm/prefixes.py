"""Prefixes of shingle sets, their posting lists, and the pairs that match in them.

If two sets must share T members, their first ``n - T + m`` members in any common
order share at least m. So only such prefixes are indexed, rarest members first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transitlake.llm.batches import slices
from transitlake.llm.tables import Workspace, join_groups, small_enough

#: Fewest documents that make a shingle common, and most common shingles that tasks hold (12 bytes each).
COMMON, MOST_HELD = 8, 500_000
#: How many times dearer a prefix must be for one more match.
COST_GROWTH = 16
#: What a posting tells of its document; ``k`` is the shingle's position in the prefix.
SIDE = ("id", "n_shingles", "matches", "k")


class Commonness:
    """Document counts of common shingles; zero for all others."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self.shingles, self.counts = np.append(shingles[order], np.uint64(0)), np.append(counts[order], np.uint32(0))

    def joined(self, other: Commonness) -> Commonness:
        """Both together; no shingle may be in both."""
        return Commonness(np.append(self.shingles[:-1], other.shingles[:-1]), np.append(self.counts[:-1], other.counts[:-1]))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self.shingles[:-1], shingles)
        return np.where(self.shingles[places] == shingles, self.counts[places], np.uint32(0))


def common_shingles(shingles: DataFrame, work: Workspace) -> Commonness:
    """The most common of all ``shingles`` (one row for each document's shingle).

    Those counted at least 8 times, or a higher power of two if there are too many to
    hold in every task. The bound decides on the order of shingles only, never on links.
    """
    counted = work.store(shingles.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON), "common")
    level, total = F.floor(F.log2("n")), 0
    least = 63
    for power, size in sorted(counted.groupBy(level).count().collect(), reverse=True):
        total += size
        if total > MOST_HELD:
            break
        least = power
    held = counted.where(level >= least).select("shingle", F.least("n", F.lit(2**32 - 1))).toArrow()
    return Commonness(held.column(0).to_numpy().view(np.uint64), held.column(1).to_numpy().astype(np.uint32))


def prefix(shingles: np.ndarray, common: Commonness, percent: int, growth: float = COST_GROWTH) -> tuple[int, np.ndarray, np.ndarray]:
    """Matches to demand of a set, the prefix that goes with them, and the document counts in it.

    The cost of a prefix is the number of postings that it meets. Each time the mean
    over its members grows by the factor ``growth``, one more match is demanded and
    one more member added; an infinite factor asks for one match of all.
    """
    counts = common.of(shingles)
    order = np.argsort(counts, kind="stable")
    shared = -(-percent * len(shingles) // 100)
    base = len(shingles) - shared + 1
    cost = int(counts[order[:base]].sum(dtype=np.int64))
    matches = min(1 + int(math.log(1 + cost / base / COMMON, growth)), shared)
    order = order[: base + matches - 1]
    return matches, shingles[order], counts[order]


def completed(whole: DataFrame, common: Commonness, percent: int, growth: float = COST_GROWTH) -> DataFrame:
    """The rows of ``whole`` (with whole sets in ``shingles``) with their prefixes, ``rare`` members of which are not common."""
    held = whole.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = held.value
        for batch in slices(batches):
            sets = [np.asarray(s.values).view(np.uint64) for s in batch.column("shingles")]
            made = [prefix(s, common, percent, growth) for s in sets]
            matches = pa.array([m for m, _, _ in made], pa.int64())
            first = pa.array([s.view(np.int64) for _, s, _ in made], pa.list_(pa.int64()))
            rare = pa.array([np.count_nonzero(counts == 0) for _, _, counts in made], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_shingles"), matches, first, rare], names=columns)

    columns = ["id", "n_shingles", "matches", "shingles", "rare"]
    whole = whole.select(*columns[:-1])
    return whole.mapInArrow(run, StructType([*whole.schema, StructField("rare", LongType())]))


def may_share_enough(percent: int) -> Column:
    """Whether the sides ``one`` and ``other``, which match at their positions ``k``, can still share enough.

    Up to ``matches - 1`` shared members may come before this one.
    """
    rest = F.expr("least(one.n_shingles - one.k, other.n_shingles - other.k)")
    before = F.expr("least(one.matches, other.matches) - 1")
    return (100 + percent) * (rest + before) >= percent * F.expr("one.n_shingles + other.n_shingles")


def matched_pairs(matches: DataFrame) -> DataFrame:
    """Pairs (a > b) that occur at least as often as the less demanding side asks, from one row for each match."""
    demand = F.least("one.matches", "other.matches")
    pairs = matches.select(F.greatest("one.id", "other.id").alias("a"), F.least("one.id", "other.id").alias("b"), demand.alias("demand"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("demand").alias("demand")).where("n >= demand").select("a", "b")


def posting_lists(indexed: DataFrame, work: Workspace, **of_list: Column) -> DataFrame:
    """One stored row for each shingle in a prefix that another prefix has too, with the aggregates ``of_list`` of all rows of that shingle.

    Most shingles are in one prefix only. The lists of those that are not common are short, so each is put
    together in one place, by one shuffle. Common shingles may be in any share of all prefixes; their rows are joined to their lists.
    """
    rows = lambda prefixes: prefixes.select("id", "n_shingles", "matches", "rare", F.posexplode("shingles").alias("k", "shingle"))
    rare = rows(indexed).where("k < rare").drop("rare").repartition("shingle")  # before the aggregates add columns
    common = work.store(rows(indexed.where("rare < size(shingles)")).where("k >= rare").drop("rare"), "common")
    of_list, whole = {"n": F.count("*"), **of_list}, Window.partitionBy("shingle")
    short = rare.withColumns({name: value.over(whole) for name, value in of_list.items()}).where("n > 1")
    met = work.store(common.groupBy("shingle").agg(*(value.alias(name) for name, value in of_list.items())).where("n > 1"), "met")
    return work.store(short.unionByName(join_groups(common, met, "shingle")), "postings")


def matched_across(postings: DataFrame, labels: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Matched pairs (a, b) of documents whose components (id, component) differ."""
    labelled = postings.drop("n").join(small_enough(labels), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = labelled.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    main = F.max_by("component", F.struct("n", "component")).alias("main")
    mixed = work.store(sizes.groupBy("shingle").agg(main, F.sum("n").alias("n"), F.count("*").alias("held")).where("held > 1"), "mixed")
    sides = work.store(join_groups(labelled, mixed, "shingle").select("shingle", "component", "main", F.struct(*SIDE).alias("one")), "open")
    outside = small_enough(work.store(sides.where("component <> main").select("shingle", F.col("component").alias("outer"), F.col("one").alias("other")), "outside"))
    once = F.expr("component <> outer and (component = main or component < outer)")
    return matched_pairs(sides.join(outside, "shingle").where(once & may_share_enough(percent)))
