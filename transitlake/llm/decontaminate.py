"""Finding benchmark passages in documents, with built-in functions only.

Both sides are cut into windows of consecutive normalised words. The windows of
the benchmark form a hash table that every executor gets, and document windows
are looked up in it; the lookup compares the words themselves, so a hit is never a
mere hash collision. Since a document window can only match if it holds the
longest word of some benchmark window, windows without such a word are not built.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import Workspace, small_enough
from transitlake.sources.tables import read_table

WINDOW_WORDS = 10
#: What separates words: ASCII signs, white space and controls.
SIGNS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Most distinct longest words that a plan carries as a set of literals; beyond it every window is looked up.
MOST_ANCHORS = 20_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster general function, which then does the same."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def split_words(text: Column) -> Column:
    """Words of a text in order; null and wordless texts give an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SIGNS}]+"), "")


def windows(words: Column, length: int, anchors: list[str] | None = None) -> Column:
    """Windows of ``length`` consecutive words: (start from 1, length, the words joined by spaces).

    With ``anchors``, only windows that hold one of these words.
    """
    none, last = F.array().cast("array<int>"), F.size(words) - (length - 1)
    if anchors is None:
        starts = F.sequence(F.lit(1), last)
    else:
        places = F.filter(F.transform(words, lambda word, k: F.when(word.isin(anchors), k + 1)), lambda k: k.isNotNull())
        starts = F.filter(F.array_distinct(F.flatten(F.transform(places, lambda k: F.sequence(k - (length - 1), k)))),
                          lambda k: (k >= 1) & (k <= last))
    return F.transform(F.when(last >= 1, starts).otherwise(none), lambda k: F.struct(
        k.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(words, k, F.lit(length)), " ").alias("words")))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct (words, length, item) of all items; an item shorter than a window is one window itself."""
    items = benchmark.select(benchmark[id_col].cast("string").alias("item"), split_words(lower_ascii(benchmark[text_col])).alias("w"))
    whole = F.array(F.struct(F.lit(1).alias("start"), F.size("w").alias("length"), F.array_join("w", " ").alias("words")))
    cut = F.when(F.size("w") >= WINDOW_WORDS, windows(F.col("w"), WINDOW_WORDS)).otherwise(whole)
    return items.where(F.size("w") > 0).select("item", F.explode(cut).alias("x")).select("x.words", "x.length", "item").distinct()


def passage_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_id_col: str, item_text_col: str,
) -> DataFrame:
    """Documents in which a benchmark window occurs: id, text_key, ``hit_words`` (positions from 1), ``items``.

    ``text_key`` tells rows apart that repeat an id with another text.
    """
    stored = Workspace(docs.sparkSession, "benchmark-windows").store(benchmark_windows(benchmark, item_id_col, item_text_col), "windows")
    lengths = sorted(row[0] for row in stored.select("length").distinct().collect()) or [WINDOW_WORDS]  # ten values at most
    longest = F.array_max(F.transform(F.split("words", " "), lambda word: F.struct(F.length(word), word.alias("word"))))["word"]
    anchors = [row[0] for row in stored.select(longest).distinct().limit(MOST_ANCHORS + 1).collect()]
    words = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"), split_words(lower_ascii(docs[text_col])).alias("w"))
    cut = [windows(F.col("w"), length, anchors if len(anchors) <= MOST_ANCHORS else None) for length in lengths]
    every = words.select("id", "text_key", F.explode(F.concat(*cut) if len(cut) > 1 else cut[0]).alias("x"))
    found = every.select("id", "text_key", "x.start", "x.words").join(small_enough(stored), "words")
    return found.groupBy("id", "text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))))).alias("hit_words"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """How much of each document is benchmark text, one row per input row.

    ``n_words`` of the document, ``n_hit`` words inside benchmark windows,
    ``n_items`` items with such a window, ``items_sha256`` over their sorted ids
    joined by commas, and ``contaminated``. Null and empty texts have no words;
    items without words match nothing, and an empty benchmark leaves every
    document clean. Other columns of either table are ignored.
    """
    hits = passage_hits(docs, benchmark, id_col, text_col, item_id_col, item_text_col)
    hits = hits.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), F.size("hit_words").alias("n_hit"), "items")
    counted = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"),
                          F.size(split_words(docs[text_col])).cast("long").alias("n_words"))
    joined = counted.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **names: str) -> DataFrame:
    """The documents without any benchmark window, all columns kept."""
    hits = passage_hits(docs, benchmark, id_col, text_col, names.get("item_id_col", "item_id"), names.get("item_text_col", "text"))
    stored = Workspace(docs.sparkSession, "contaminated").store(hits.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key")), "ids")
    same = docs[id_col].eqNullSafe(F.col("hit_id")) & (F.xxhash64(docs[text_col]) == F.col("hit_key"))
    return docs.join(small_enough(stored), same, "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **names: str) -> DataFrame:
    """All documents, with benchmark windows cut out of their texts and everything else left as it is."""
    hits = passage_hits(docs, benchmark, id_col, text_col, names.get("item_id_col", "item_id"), names.get("item_text_col", "text"))
    hits = hits.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), "hit_words")
    joined = docs.join(hits, docs[id_col].eqNullSafe(hits["hit_id"]) & (F.xxhash64(docs[text_col]) == hits["hit_key"]), "left")
    text = docs[text_col]
    rest = F.filter(F.regexp_extract_all(text, F.lit(f"([{SIGNS}]*[^{SIGNS}]+)")), lambda _, k: ~F.array_contains(hits["hit_words"], k + 1))
    tail = F.regexp_extract(text, rf"[{SIGNS}]*\z", 0)
    cut = F.when(hits["hit_words"].isNull(), text).otherwise(F.concat(F.array_join(rest, ""), tail))
    return joined.select(*(cut.alias(name) if name == text_col else docs[name] for name in docs.columns))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all documents in ``folder``."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
