"""Jaccard similarity join on word n-grams with adaptive multi-match prefixes.

If two sets must share T members, their first ``n - T + m`` members in any common
order share at least m. So only such prefixes are indexed, rarest members first, and
a pair is verified only after m matches. Documents with common members in their
prefix would meet many candidates: they take a longer prefix and demand more matches.

1. Common shingles are counted over all documents. The order is: shingles that are
   not common by hash, then common ones by count. As most prefixes hold just the
   lowest hashes, a third of all hashes is counted for every document, and the rest
   only for documents whose prefix reaches beyond (members of large families, or
   texts made of common passages).
2. In each posting list every document meets one leader, the one with the fewest rarer
   shingles of its own, which is the most likely to be similar to all. Links are
   confirmed on the full shingle sets, and linked documents get a common component.
3. Pairs of a posting list that still lie in different components follow. Their
   positions in both sets bound what they can share, which rules out most of them.
   So no link between components is lost, yet the members of a large family are never
   all paired.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.batches import map_texts
from transitlake.llm.neardup import components, similar_pairs
from transitlake.llm.prefixes import (
    SIDE, Commonness, common_shingles, completed, matched_across, matched_pairs, may_share_enough, posting_lists, prefix,
)
from transitlake.llm.shingles import WordHashes, shingle_set
from transitlake.llm.tables import Workspace, join_groups, small_enough
from transitlake.sources.tables import read_table

#: Links need 100 * |A and B| >= 80 * |A or B|.
PERCENT = 80
#: Shingles below this hash are counted for every document.
LOW_HASHES = np.uint64(2**64 // 3)


def low_shingles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lowest third of each document's shingle hashes, one a row."""

    def make() -> Callable[[str], tuple]:
        hashes = WordHashes()

        def low(text: str) -> tuple:
            shingles = shingle_set(text, hashes)
            return (shingles[: np.searchsorted(shingles, LOW_HASHES)].view(np.int64),)

        return low

    return map_texts(docs, id_col, text_col, make, "shingles array<long>").select(F.explode("shingles").alias("shingle"))


def prefixes(docs: DataFrame, id_col: str, text_col: str, common: Commonness) -> DataFrame:
    """Per row of ``docs``: id, n_shingles, set_key (equal for equal sets, null for none), matches, shingles.

    Where the prefix depends on shingles that are not counted yet, ``matches`` is null
    and ``shingles`` is the whole set.
    """
    held = docs.sparkSession.sparkContext.broadcast(common)

    def make() -> Callable[[str], tuple]:
        hashes, common = WordHashes(), held.value

        def of_text(text: str) -> tuple:
            shingles = shingle_set(text, hashes)
            if not len(shingles):
                return 0, None, None, None
            key = xxhash.xxh3_128_digest(shingles.tobytes())
            matches, first, counts = prefix(shingles, common, PERCENT)
            if counts.any() or first[-1] >= LOW_HASHES:
                return len(shingles), key, None, shingles.view(np.int64)
            return len(shingles), key, matches, first.view(np.int64)

        return of_text

    schema = "n_shingles long, set_key binary, matches long, shingles array<long>"
    return map_texts(docs, id_col, text_col, make, schema).withColumnRenamed(id_col, "id")


def ngram_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every document under similarity 0.8 of five-word shingle sets.

    One row per input row: the id, ``n_shingles`` and ``component_id`` (smallest id
    reachable over links). Null and empty texts have no shingles and link with nothing,
    as do rows without an id. Rows with the same id count as one document that has the
    links of all its texts. Other columns are ignored; an empty table gives no rows.
    """
    work = Workspace(docs.sparkSession, "ngram-join")
    common = common_shingles(low_shingles(docs, id_col, text_col), work)
    signed = work.store(prefixes(docs, id_col, text_col, common), "prefixes")
    linkable = signed.where("id is not null and set_key is not null")

    # equal sets are one class, which its smallest id stands for
    classes = work.store(linkable.groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("n")), "classes")
    copies = join_groups(linkable.select("id", "set_key"), classes.where("n > 1"), "set_key").where("id <> first").select("id", "set_key")
    single = linkable.join(small_enough(work.store(copies, "copies")), ["id", "set_key"], "left_anti")

    crowded = work.store(single.where("matches is null"), "crowded")
    high = crowded.select(F.explode("shingles").alias("shingle")).where((F.col("shingle") < 0) | (F.col("shingle") >= int(LOW_HASHES)))
    plain = single.where("matches is not null").withColumn("rare", F.size("shingles").cast("long"))  # no common shingle in the prefix
    indexed = plain.drop("set_key").unionByName(completed(crowded, common.joined(common_shingles(high, work)), PERCENT))
    leader = F.min(F.struct((F.col("k") / F.col("n_shingles")).alias("rarer"), *SIDE))
    postings = posting_lists(indexed, work, other=leader)
    stars = postings.select(F.struct(*SIDE).alias("one"), "other")
    pairs = work.store(matched_pairs(stars.where(may_share_enough(PERCENT) & F.expr("one.id <> other.id"))), "pairs")
    links = work.store(similar_pairs(pairs, docs, id_col, text_col, PERCENT), "similar")
    labels = work.store(components(links, work), "components")

    across = matched_across(postings, labels, PERCENT, work)
    across = work.store(across.join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.union(work.store(similar_pairs(across, docs, id_col, text_col, PERCENT), "similar"))

    # an id with several texts ties their classes together
    repeated = linkable.groupBy("id").agg(F.min("set_key").alias("least"), F.max("set_key").alias("most")).where("least <> most")
    ties = linkable.join(repeated, "id", "left_semi").join(classes, "set_key").select("id", "first")
    labels = work.store(components(links.union(ties), work), "components")

    of_set = classes.join(labels, classes["first"] == labels["id"], "left").select("set_key", "n", F.coalesce("component", "first").alias("component_id"))
    rows = signed.select("id", "n_shingles", "set_key")
    linked = join_groups(rows.where("id is not null and set_key is not null"), work.store(of_set, "sets"), "set_key")
    alone = rows.where("id is null or set_key is null").withColumn("component_id", F.col("id"))
    columns = [F.col("id").alias(id_col), "n_shingles", "component_id"]
    return linked.select(*columns).union(alone.select(*columns))


def ngram_join_components(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity-join component of all documents in ``folder``."""
    return ngram_join(read_table(spark, folder, "documents"))
