"""Quality rules for documents: word counts, repetition, and how well the text compresses.

Prose of a given length compresses by a narrow range of ratios. Repeated
boilerplate, symbol noise and tables compress better than that; encoded data and
random characters compress worse. A document is therefore judged by the ratio of
its whole text and by the ratios of fixed chunks, against limits that depend on
length, because a longer text always compresses better.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

from transitlake.llm.batches import filter_texts, map_texts
from transitlake.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class CompressionBands:
    """Ratios (bytes before / after zstandard) that prose keeps within, by text length.

    ``log2_bytes`` are lengths as powers of two; limits between them are
    interpolated. They go on to twice the compressor's window of 2 MiB, beyond
    which the ratio of prose stays the same. Texts shorter than ``min_bytes`` are not judged, since a frame
    header dominates them. A document fails if its whole text is outside the
    band, or if more than ``bad_chunk_share`` of its chunks are.
    """

    log2_bytes: tuple[float, ...] = (6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22)
    lowest: tuple[float, ...] = (0.6, 0.85, 1.0, 1.15, 1.3, 1.4, 1.5, 1.55, 1.6, 1.6, 1.6, 1.6, 1.6, 1.6, 1.6, 1.6, 1.6)
    highest: tuple[float, ...] = (1.25, 1.42, 1.67, 1.9, 2.1, 2.22, 2.3, 2.4, 2.48, 2.56, 2.64, 2.72, 2.78, 2.88, 2.91, 2.93, 2.94)
    min_bytes: int = 64
    chunk_bytes: int = 4096
    bad_chunk_share: float = 0.25
    level: int = 3

    def judge(self) -> Callable[[bytes], tuple[float, int, bool]]:
        """A function giving a text's ratio, its number of chunks outside the band, and whether it passes."""
        compress = zstandard.ZstdCompressor(level=self.level).compress

        def outside(size: int, ratio: float) -> bool:
            if size < self.min_bytes:
                return False
            at = np.log2(size)
            return not np.interp(at, self.log2_bytes, self.lowest) <= ratio <= np.interp(at, self.log2_bytes, self.highest)

        def of(data: bytes) -> tuple[float, int, bool]:
            ratio = len(data) / len(compress(data))
            passes = not outside(len(data), ratio)
            if len(data) <= self.chunk_bytes:
                return ratio, int(not passes), passes
            chunks = [data[k : k + self.chunk_bytes] for k in range(0, len(data), self.chunk_bytes)]
            bad = sum(outside(len(chunk), len(chunk) / len(compress(chunk))) for chunk in chunks)
            return ratio, bad, passes and bad <= self.bad_chunk_share * len(chunks)

        return of


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Number of words that lie in a window of ``window`` words found at least twice in the text."""
    if len(words) <= window:
        return 0
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    distinct = len(numbers)
    keys, size = ids, distinct
    for k in range(1, window):
        if size * distinct >= 2**62:  # number the windows so far anew, so that a key never overflows
            keys = np.unique(keys, return_inverse=True)[1]
            size = int(keys.max()) + 1
        keys, size = keys[:-1] * distinct + ids[k:], size * distinct
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[place] > 1
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def rule_checker(bands: CompressionBands) -> Callable[[str], tuple]:
    """A function from a text to (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, ratio, bad_chunks)."""
    judge = bands.judge()

    def check(text: str) -> tuple:
        data = text.encode()
        words = data.split()  # bytes split at exactly the six ASCII white-space characters
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        repeats = repeated_words(words)
        failed = len(words) < 10 or 100 * repeats > 20 * len(words)
        ratio, bad_chunks, passes = judge(data) if data else (0.0, 0, False)
        return (
            len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, passes and not failed, ratio, bad_chunks,
        )

    return check


def quality_measures(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bands: CompressionBands = CompressionBands(),
) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Words are runs without ASCII white space. ``base_failed`` marks documents of
    fewer than ten words or with more than a fifth of their words in repeated
    five-word windows; ``kept`` also needs the compression ratios to be within
    ``bands``. A null or empty text has no words and fails. Repeated rows are
    judged each on its own; other columns are ignored.
    """
    return map_texts(docs, id_col, text_col, lambda: rule_checker(bands), (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, ratio double, bad_chunks long"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", bands: CompressionBands = CompressionBands()) -> DataFrame:
    """The documents that pass all rules of :func:`quality_measures`, with all their columns."""

    def make() -> Callable[[str], bool]:
        check = rule_checker(bands)
        return lambda text: check(text)[6]

    return filter_texts(docs, text_col, make)


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of all documents in ``folder``."""
    return quality_measures(read_table(spark, folder, "documents"))
