"""Spelling variants: words one edit apart, found with blocked Gram matrices of letter counts.

One inserted or deleted letter changes one letter count by one, and a replaced letter
changes two. So the squared distance of the letter counts of two such words is at most
two. A matrix product gives it for a whole block of words against another one, and only
the pairs that remain are compared letter by letter.

Words are dealt into blocks by length and by how many of their letters fall in each of
three classes. An edit moves a word to an adjacent block at most, so a block meets
a few others instead of the whole vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.batches import column, slices
from transitlake.llm.tables import Workspace, small_enough

#: Words are maximal runs of a-z (after lower-casing A-Z) and the letters from À to ÿ.
LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
WORD = re.compile("[a-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(ord("À"), ord("ÿ") + 1)]))
#: A form must be this many times as frequent as its variant.
FORM_FACTOR = 2
CLASSES = 3
BLOCK_WORDS = 2048
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000
#: Up to this length, 32-bit floats hold all sums of squared counts exactly.
SINGLE_PRECISION = 2000


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of each word over all texts: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in slices(batches):
            for text in column(batch, "text"):
                held.update(WORD.findall((text or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield flush()
                    held.clear()
        yield flush()

    counts = docs.select(docs[text_col].alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def class_counts(word: Column) -> Column:
    """How many letters of a word fall in each class, as an array that sums to its length."""
    return F.array(*[F.length(word) - F.length(F.translate(word, LETTERS[k::CLASSES], "")) for k in range(CLASSES)])


def adjacent(counts: Column) -> Column:
    """Class counts that one edit can lead to; of two words of one length, only the one with the smaller counts lists the other."""
    moved = lambda steps: F.array(*[counts[k] + steps.get(k, 0) for k in range(CLASSES)])
    inserted = [moved({k: 1}) for k in range(CLASSES)]
    replaced = [moved({k: -1, j: 1}) for k in range(CLASSES) for j in range(k)]
    return F.array(counts, *inserted, *replaced)


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of character codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter."""
    counts = np.zeros((len(codes), 256), np.float32 if codes.shape[1] <= SINGLE_PRECISION else np.float64)
    rows = np.arange(len(codes))
    for place in codes.T:
        counts[rows, place] += 1
    return counts[:, [ord(letter) for letter in LETTERS]]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of two code matrices, as wide as each other or one letter apart, differ by one edit."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= width


def near_in_blocks(one: list[str], other: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near pairs between two blocks; ``one`` has the shorter words."""
    first, second = letters(one), letters(other)
    a, b = letter_counts(first), letter_counts(second)
    apart = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    k, j = np.nonzero(apart <= 2)
    near = one_edit_apart(first[k], second[j])
    return k[near], j[near]


def near_words(words: DataFrame, work: Workspace) -> DataFrame:
    """All pairs of stored ``words`` (word, n) one edit apart, in both directions: word, near, near_n."""
    placed = words.withColumn("key", class_counts(F.col("word")))
    parts = placed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), "parts").alias("part")
    blocks = placed.join(small_enough(work.store(parts, "parts")), "key").select("key", part, "word", "n")
    blocks = blocks.groupBy("key", "part").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("block"))
    blocks = work.store(blocks.select("key", "part", F.col("block.word").alias("words"), F.col("block.n").alias("counts")), "blocks")
    one = blocks.select(F.col("key").alias("own"), F.col("part").alias("own_part"), F.col("words").alias("one"), F.col("counts").alias("one_n"),
                        F.explode(adjacent(F.col("key"))).alias("key"))
    met = one.join(blocks, "key").where("own <> key or own_part <= part")
    met = met.select("one", "one_n", F.col("words").alias("other"), F.col("counts").alias("other_n"), F.expr("own = key and own_part = part").alias("same"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16):
            for row in batch.to_pylist():
                k, j = near_in_blocks(row["one"], row["other"])
                if row["same"]:
                    k, j = k[k < j], j[k < j]
                one, other = np.array(row["one"], object), np.array(row["other"], object)
                one_n, other_n = np.array(row["one_n"], np.int64), np.array(row["other_n"], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([one[k], other[j]]), pa.string()), pa.array(np.concatenate([other[j], one[k]]), pa.string()),
                    pa.array(np.concatenate([other_n[j], one_n[k]]))], ["word", "near", "near_n"])

    # much work a row, so the block pairs are spread over all tasks whatever their size
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(tasks).mapInArrow(search, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of at least five letters and three occurrences with the form that it is a variant of.

    Columns: ``word``, ``form`` (the most frequent word one edit away, the first in
    code-point order among equals, if at least twice as frequent; else null), ``root``
    (reached by following forms to the last, or the word itself), ``n`` (occurrences),
    ``n_near`` (words one edit away) and ``form_n``. Null and empty texts have no words;
    repeated rows count as often as they occur. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "spelling")
    words = work.store(word_counts(docs, text_col).where(F.col("n") >= LEAST_OCCURRENCES), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words, work).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order")).withColumn("frequent", F.col("form_n") >= FORM_FACTOR * F.col("n"))
    found = work.store(found.select(
        "word", F.when(F.col("frequent"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("frequent"), F.col("form_n")).alias("form_n")), "forms")

    # counts at least double with each step, so a chain is short; each round doubles the distance
    roots, moving = work.store(found.where("form is not null").select("word", F.col("form").alias("root")), "roots"), 1
    while moving:
        ahead = small_enough(roots).select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = work.store(moved, "roots")
        moving, roots = moved.where("moved").count(), moved.drop("moved")
    return found.join(small_enough(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
