"""Near-duplicate documents by MinHash bands, checked with odd sketches and then on whole shingle sets.

1. Every text becomes its set of five-word shingles. Texts with equal sets form a
   class, and only the smallest id of a class goes on.
2. MinHash samples of independent functions are cut into bands, which propose
   candidates. A larger number of samples of one function, the least hash of each
   of 1024 bins, is folded into an odd sketch: a bitmap in which each sample flips
   one bit. The number of bits in which two sketches differ estimates high
   similarities closely, so most chance candidates fall away without reading a text.
3. Each document of a band is compared with one leader of that band only, the one
   that shares its bands with the most others.
   Links are confirmed on the full shingle sets, and linked documents get a
   common component.
4. The other documents of a band may still be of several components. In a band of up
   to 128 of them, the sketches of all pairs across components are compared. Those of
   larger bands are looked up by their rarest shingles, for links between different
   components. So no link is lost, yet the members of a large group are never paired
   with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.batches import column, map_texts, slices
from transitlake.llm.prefixes import common_shingles, completed, matched_across, posting_lists
from transitlake.llm.shingles import WordHashes, mixed, shingle_set
from transitlake.llm.tables import Workspace, join_groups, small_enough
from transitlake.sources.tables import read_table

#: Links need 100 * |A and B| >= 75 * |A or B|.
PERCENT = 75
#: A pair of similarity 0.75 shares no band with probability (1 - 0.75^4)^32, about 5 in a million.
BANDS, BAND_SAMPLES = 32, 4
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 2048
BIN_BITS = 10
#: How far two sketches may exceed the difference expected at similarity 0.75; its standard deviation is about 6 %.
SKETCH_MARGIN = 1.22
#: Most documents of a band that are compared pair by pair; each then meets a bounded number of others.
PAIRED = 128


def odd_sketch(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of samples of a sorted shingle set, one for each bin in use, and their parity bitmap as 64-bit integers."""
    bins = shingles >> np.uint64(64 - BIN_BITS)
    least = shingles[np.flatnonzero(np.diff(bins, prepend=bins[:1] + np.uint64(1)))]
    places = (least % np.uint64(SKETCH_BITS)).astype(np.int64)
    bits = (np.bincount(places, minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return len(least), np.packbits(bits).view(np.int64)


def maybe_similar(one: str, other: str) -> Column:
    """Whether the sketches of two sides (structs of n and bits) are as close as those of similar sets can be.

    Of two sets at similarity 0.75, a seventh of all samples flips a bit while
    few bins hold several shingles, and a quarter once all bins are in use.
    """
    words_apart = (F.bit_count(F.get(f"{one}.bits", F.lit(k)).bitwiseXOR(F.get(f"{other}.bits", F.lit(k)))) for k in range(SKETCH_BITS // 64))
    bits_apart = sum(words_apart, F.lit(0))
    samples = F.col(f"{one}.n") + F.col(f"{other}.n")
    flips = samples * (1 / 7 + (1 / 4 - 1 / 7) * samples / 2 ** (BIN_BITS + 1))
    return bits_apart <= SKETCH_MARGIN * SKETCH_BITS / 2 * (1 - F.exp(-2 * flips / SKETCH_BITS)) + 2


def sampler(seed: int = 7) -> Callable[[np.ndarray], np.ndarray]:
    """A function from a shingle set to its band keys."""
    rng = np.random.default_rng(seed)
    flips = rng.integers(0, 2**32, (SAMPLES, 1), np.uint32)
    factors = rng.integers(0, 2**31, (SAMPLES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    band_factors = rng.integers(0, 2**63, (BAND_SAMPLES,), np.uint64) * np.uint64(2) + np.uint64(1)
    band_seeds = rng.integers(0, 2**63, (BANDS,), np.uint64)

    def sample(shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(16)).astype(np.uint32)
        least = np.full(SAMPLES, 2**32 - 1, np.uint32)
        for k in range(0, len(low), 1024):  # blocks that stay in the processor's cache
            least = np.minimum(least, ((low[k : k + 1024] ^ flips) * factors).min(axis=1))
        wide = least.astype(np.uint64)
        bands = mixed((mixed(wide).reshape(BANDS, BAND_SAMPLES) * band_factors).sum(axis=1, dtype=np.uint64) + band_seeds)
        return bands.view(np.int64)

    return sample


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: id, n_shingles, set_key (equal for equal sets, null for none), bands, sketch (n, bits)."""

    def make() -> Callable[[str], tuple]:
        hashes, sample = WordHashes(), sampler()

        def sign(text: str) -> tuple:
            shingles = shingle_set(text, hashes)
            if not len(shingles):
                return 0, None, None, None, None
            return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), sample(shingles), *odd_sketch(shingles)

        return sign

    schema = "n_shingles long, set_key binary, bands array<long>, n long, bits array<long>"
    made = map_texts(docs, id_col, text_col, make, schema)
    return made.select(F.col(id_col).alias("id"), "n_shingles", "set_key", "bands", F.struct("n", "bits").alias("sketch"))


def whole_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The shingle sets of the documents in ``ids`` (id): id, n_shingles, matches (null), shingles."""

    def make() -> Callable[[str], tuple]:
        hashes = WordHashes()

        def whole(text: str) -> tuple:
            shingles = shingle_set(text, hashes)
            return len(shingles), None, shingles.view(np.int64)

        return whole

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(small_enough(ids), "id", "left_semi")
    return map_texts(texts, "id", "text", make, "n_shingles long, matches long, shingles array<long>")


def similar_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int = PERCENT) -> DataFrame:
    """Those of the stored candidate ``pairs`` (a, b) whose full shingle sets are similar enough."""
    wanted = small_enough(pairs).select(F.explode(F.array("a", "b")).alias("id"))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(wanted, "id", "left_semi")
    sides = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last = WordHashes(), ("", np.zeros(0, np.uint64))
        for batch in slices(batches, 64):
            linked = []
            for one, other in zip(column(batch, "text_a"), column(batch, "text_b"), strict=True):
                if other != last[0]:  # rows of one partner mostly follow each other
                    last = other, shingle_set(other, hashes)
                first, second = shingle_set(one, hashes), last[1]
                both = len(np.intersect1d(first, second, assume_unique=True))
                linked.append(100 * both >= percent * (len(first) + len(second) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return sides.mapInArrow(confirm, pairs.select("a", "b").schema)


def pairs_across(members: DataFrame) -> DataFrame:
    """Pairs (a > b) of one band with similar sketches but different components, from ``members`` (band, id, component, sketch)."""
    one = members.select("band", F.col("id").alias("a"), F.col("component").alias("inner"), F.col("sketch").alias("one"))
    other = members.select("band", F.col("id").alias("b"), F.col("component").alias("outer"), F.col("sketch").alias("other"))
    return one.join(other, "band").where(F.expr("a > b and inner <> outer") & maybe_similar("one", "other")).select("a", "b").distinct()


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (a, b): columns id, component.

    Alternates two steps on the list of links, each of which moves links towards
    the smallest neighbour, until every link leads to a component's smallest id.
    """
    state = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = work.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select("a", "b", "m")
        smaller = smaller.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x")).select("x.a", F.col("x.m").alias("b"))
        links = work.store(smaller.where("a <> b").distinct(), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every document under similarity 0.75 of five-word shingle sets.

    One row per input row: the id, ``n_shingles``, ``component_id`` (smallest id
    reachable over links) and ``kept`` (true for the document with that id). Null
    and empty texts have no shingles and link with nothing, as do rows without an
    id. Rows that repeat an id count as one document. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    signed = work.store(signatures(docs, id_col, text_col), "signatures")
    linkable = signed.where("id is not null and set_key is not null")
    classes = work.store(linkable.groupBy("set_key").agg(F.min("id").alias("id"), F.count("*").alias("n")), "classes")
    single = linkable.join(classes, ["set_key", "id"], "left_semi")
    banded = single.select("id", F.explode("bands").alias("band"))
    sketches = single.select("id", "sketch")

    # the document that shares its bands with the most others is the likeliest to be similar to all of them
    met = work.store(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "met")
    buckets = work.store(join_groups(banded, met, "band"), "buckets")
    company = buckets.groupBy("id").agg(F.sum("n").alias("company"))
    leader = F.max_by("id", F.struct("company", "id")).alias("leader")
    leaders = work.store(buckets.join(company, "id").groupBy("band").agg(leader, F.count("*").alias("n")), "leaders")
    followers = work.store(join_groups(buckets.drop("n"), leaders, "band").where("id <> leader").select("band", "id", "leader"), "followers")
    leader_sketches = single.select(F.col("id").alias("leader"), F.col("sketch").alias("leader_sketch"))
    stars = followers.select("id", "leader").distinct().join(sketches, "id").join(leader_sketches, "leader")
    pairs = stars.where(maybe_similar("sketch", "leader_sketch")).select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()

    pairs = work.store(pairs, "pairs")
    links = work.store(similar_pairs(pairs, docs, id_col, text_col), "similar")
    labels = work.store(components(links, work), "components")

    # all were compared with their leaders; what is left are pairs of others whose components differ
    labelled = followers.join(labels, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    of_band = labelled.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
    mixed_bands = work.store(of_band.where("least <> most").select("band", "n"), "mixed")
    members = work.store(join_groups(labelled, mixed_bands.where(F.col("n") <= PAIRED), "band").drop("n").join(sketches, "id"), "members")
    within = pairs_across(members)

    # in large bands, pairs across components by their rarest shingles
    open_ids = work.store(join_groups(followers, mixed_bands.where(F.col("n") > PAIRED), "band").select("id").distinct(), "open")
    sets = work.store(whole_sets(docs, open_ids, id_col, text_col), "sets")
    common = common_shingles(sets.select(F.explode("shingles").alias("shingle")), work)
    matched = matched_across(posting_lists(completed(sets, common, PERCENT, math.inf), work), labels, PERCENT, work)
    sides = matched.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("one")), "a").join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("other")), "b")
    across = within.union(sides.where(maybe_similar("one", "other")).select("a", "b")).distinct()
    across = work.store(across.join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.union(work.store(similar_pairs(across, docs, id_col, text_col), "similar"))
    labels = work.store(components(links, work), "components")

    of_set = work.store(classes.join(labels, "id", "left").select("set_key", "n", F.coalesce("component", "id").alias("component_id")), "sets")
    rows, own = signed.select("id", "n_shingles", "set_key"), F.col("id")
    linked = join_groups(rows.where("id is not null and set_key is not null"), of_set, "set_key").select(own, "n_shingles", "component_id")
    alone = rows.where("id is null or set_key is null").select(own, "n_shingles", own.alias("component_id"))
    kept = F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))
    return linked.union(alone).withColumnRenamed("id", id_col).withColumn("kept", kept)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, all columns kept."""
    work = Workspace(docs.sparkSession, "drop-near-duplicates")
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("dropped_id")).distinct()
    dropped = small_enough(work.store(dropped, "dropped"))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of all documents in ``folder``."""
    return near_duplicates(read_table(spark, folder, "documents"))
