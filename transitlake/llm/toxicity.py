"""Toxic documents, by a string-kernel support vector machine on sentences.

Two words are alike if they share subsequences of four letters, weighted down by
the gaps in them, so insults with inserted, dropped or spaced-out characters stay
close to the plain ones. Landmarks are the words most typical of toxic documents;
a sentence is described by how close its closest word comes to each landmark
(Nyström's approximation of the kernel), and a linear machine on that description
is trained on one sentence per labelled document, the most suspicious one. A
document scores as its worst sentence.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.batches import column, filter_texts, map_texts, slices
from transitlake.llm.tables import Workspace, small_enough
from transitlake.sources.tables import read_table

#: Bounds of what a model is fitted on: labelled documents, and landmark words.
TRAINING_DOCUMENTS = 12_000
LANDMARKS = 96
#: Least excess of a landmark in toxic documents, in standard deviations; rare words reach 5 by chance.
LEAST_EXCESS = 6.5
THRESHOLD = 0.7
PENALTY = 0.0002
ORDER, SPAN, DECAY = 4, 6, 0.6
#: Words less alike than this to every landmark count as unlike.
LEAST_LIKENESS = 0.4
LONGEST_WORD = 40
WORD_CACHE = 300_000
#: Places of the letters of a subsequence, its first letter at 0.
PATTERNS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]
#: Least norm of a word's subsequence weights, by its length.
WORD_NORMS = np.array([sum(DECAY ** (2 * (p[-1] - ORDER + 1)) * max(0, n - p[-1]) for p in PATTERNS) ** 0.5 for n in range(LONGEST_WORD + 1)]) * 0.999
LOOKALIKES = str.maketrans("013457@$", "oieastas")
SENTENCE_END = re.compile(r"[.!?]+(?:\s+|\Z)|\n\s*")
#: A mark inside a token: put into a word, or the end of a sentence without a space after it.
INNER_MARK = re.compile(r"(?<=\w)[.!?]+(?=\w)")
#: Letters spaced out one by one.
SINGLE_LETTERS = re.compile(r"\b\w\W\w\W\w\W\w\b")
SPACED_WORD = re.compile(r"(?<!\w)(?:\w[^\w\n]){3,}\w(?!\w)")
EDGES = re.compile(r"^[^\w@$]+|\W+$")
OTHER_SIGNS = re.compile(r"[\W\d_]+")


def plain_word(token: str) -> str:
    """A token as lower-case letters: signs at its edges and inside dropped, look-alike digits read as letters."""
    return OTHER_SIGNS.sub("", EDGES.sub("", token.lower()).translate(LOOKALIKES))[:LONGEST_WORD]


def letter_codes(word: str) -> list[int]:
    """Letters as numbers below 32: a-z as 1 to 26, all others on five numbers."""
    return [ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % 5 for c in word]


def subsequences(word: str) -> dict[int, float]:
    """Normalised weight of each gapped subsequence of ``ORDER`` letters in a word."""
    codes, found = letter_codes(word), {}
    for start in range(len(codes) - ORDER + 1):
        for pattern in PATTERNS:
            if start + pattern[-1] < len(codes):
                key = 0
                for place in pattern:
                    key = key * 32 + codes[start + place]
                found[key] = found.get(key, 0.0) + DECAY ** (pattern[-1] - ORDER + 1)
    length = sum(weight * weight for weight in found.values()) ** 0.5
    return {key: weight / length for key, weight in found.items()}


class Likeness:
    """Likeness of tokens to the landmarks: an array, or None for tokens unlike all of them. Remembers tokens."""

    def __init__(self, landmarks: list[str]):
        self.size, self.parts = len(landmarks), {}
        for number, landmark in enumerate(landmarks):
            for key, weight in subsequences(landmark).items():
                self.parts.setdefault(key, []).append((number, weight))
        self.greatest = np.zeros(32**ORDER, np.float32)
        for key, shares in self.parts.items():
            self.greatest[key] = max(weight for _, weight in shares)
        self.near: dict[str, np.ndarray | None] = {}

    def of_word(self, word: str) -> np.ndarray | None:
        near = np.zeros(self.size, np.float32)
        for key, weight in subsequences(word).items():
            for number, other in self.parts.get(key, ()):
                near[number] += weight * other
        return near if near.max(initial=0) >= LEAST_LIKENESS else None

    def may_be_like(self, words: list[str]) -> np.ndarray:
        """Which words could reach the least likeness, by a bound that is looked up for all words at once."""
        width = max(map(len, words)) + SPAN - 1
        letters = np.frombuffer("".join(word.ljust(width, "\0") for word in words).encode("utf-32-le", "replace"), "<u4").astype(np.int32)
        codes = np.where((letters >= 97) & (letters <= 122), letters - 96, np.where(letters, 27 + letters % 5, 0)).reshape(len(words), width)
        end, found = width - SPAN + 1, np.zeros(len(words), np.float32)
        for a, b, c, d in PATTERNS:
            key = ((codes[:, a : a + end] * 32 + codes[:, b : b + end]) * 32 + codes[:, c : c + end]) * 32 + codes[:, d : d + end]
            found += DECAY ** (d - ORDER + 1) * self.greatest[key].sum(axis=1)
        return found >= LEAST_LIKENESS * WORD_NORMS[[len(word) for word in words]]

    def suspicious(self, tokens: set[str]) -> dict[str, np.ndarray]:
        """Those of the tokens that are like some landmark."""
        if len(self.near) >= WORD_CACHE:
            self.near.clear()
        if new := [token for token in tokens if token not in self.near]:
            words = [token.lower() if token.isalpha() and len(token) <= LONGEST_WORD else plain_word(token) for token in new]
            for token, word, maybe in zip(new, words, self.may_be_like(words).tolist(), strict=True):
                self.near[token] = self.of_word(word) if maybe else None
        return {token: near for token in tokens if (near := self.near[token]) is not None}


def tokens_of(text: str) -> set[str]:
    """What stands between white space, and also the parts of tokens with a mark inside."""
    tokens = set(text.split())
    return tokens.union(*map(INNER_MARK.split, tokens)) if INNER_MARK.search(text) else tokens


def sentence_features(text: str, likeness: Likeness) -> np.ndarray:
    """One row per sentence with a suspicious word: its greatest likeness to each landmark."""
    runs = {run for run in SPACED_WORD.findall(text)} if SINGLE_LETTERS.search(text) else set()
    found = list(likeness.suspicious(runs).values())
    if likeness.suspicious(tokens_of(text)):
        for sentence in SENTENCE_END.split(text):
            if here := likeness.suspicious(tokens_of(sentence)):
                found.append(np.max(list(here.values()), axis=0))
    return np.array(found) if found else np.zeros((0, likeness.size), np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks with the machine's weights on the likeness to them, and the line that turns margins into scores."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scorer(self) -> Callable[[str], float]:
        likeness = Likeness(self.landmarks)

        def score(text: str) -> float:
            rows = sentence_features(text, likeness) if self.landmarks else ()
            margin = max(self.bias, float((rows @ self.weights).max() + self.bias)) if len(rows) else self.bias
            return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))

        return score


def fit_margins(features: np.ndarray, labels: np.ndarray, landmarks: list[str]) -> ToxicityModel:
    """Fit the support vector machine (squared hinge loss) in the landmarks' kernel space, then its score line."""
    parts = [subsequences(word) for word in landmarks]
    kernel = np.array([[sum(w * b.get(k, 0.0) for k, w in a.items()) for b in parts] for a in parts])
    values, vectors = np.linalg.eigh(kernel)
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    x = np.hstack([features @ root, np.ones((len(features), 1))])
    sign = np.where(labels > 0, 1.0, -1.0)
    w, penalty = np.zeros(x.shape[1]), PENALTY * len(x) * np.r_[np.ones(x.shape[1] - 1), 1e-6]
    for _ in range(50):  # Newton steps; each solves for the examples inside the margin
        inside = sign * (x @ w) < 1
        new = np.linalg.solve(x[inside].T @ x[inside] + np.diag(penalty), x[inside].T @ sign[inside])
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    margins, line = x @ w, np.zeros(2)
    design = np.c_[margins, np.ones(len(x))]
    target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), design.T @ (target - p) - 1e-3 * line)
        line = line + step
        if np.abs(step).max() < 1e-6:
            break
    return ToxicityModel(landmarks, root @ w[:-1], float(w[-1]), float(line[0]), float(line[1]))


def is_held_out(id_column: Column) -> Column:
    """Documents that no model learns from: a third, by the checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from at most ``TRAINING_DOCUMENTS`` labelled documents that are not held out.

    Without labelled documents of both kinds, the model scores every text alike,
    by the share of toxic ones.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    chosen = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).where(~is_held_out(F.col("id")) & F.col("toxic").isNotNull())
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("text is not null")
    chosen = chosen.join(texts.select("id"), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    examples = work.store(texts.join(small_enough(work.store(chosen, "chosen")), "id"), "examples")
    totals = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < totals[1] < totals[0]:
        share = (totals[1] + 0.5) / (totals[0] + 10)
        return ToxicityModel([], np.zeros(0), 0.0, 0.0, float(np.log(share / (1 - share))))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(word, toxic) for text, toxic in zip(column(batch, "text"), column(batch, "toxic"), strict=True)
                     for word in {plain_word(token) for token in set(text.split())} if len(word) >= ORDER]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int32())], names=["word", "toxic"])

    # how much more a word occurs in toxic documents than chance would have it, in standard deviations
    rate = totals[1] / totals[0]
    counts = examples.mapInArrow(words, "word string, toxic int").groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    excess = (F.col("t") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    chosen_words = counts.where((excess >= LEAST_EXCESS) & (F.col("t") > 0.5 * F.col("n"))).select("word", excess.alias("excess")).orderBy(F.desc("excess"), "word").limit(LANDMARKS)
    best = chosen_words.collect()
    landmarks, excesses = [row["word"] for row in best], np.array([row["excess"] for row in best])
    if not landmarks:
        return ToxicityModel([], np.zeros(0), 0.0, 0.0, float(np.log(rate / (1 - rate))))

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likeness = Likeness(landmarks)
        for batch in slices(batches):
            rows = [sentence_features(text, likeness) for text in column(batch, "text")]
            picked = [r[(r * excesses).max(axis=1).argmax()].tolist() if len(r) else [0.0] * len(landmarks) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.names.index("toxic")), pa.array(picked, pa.list_(pa.float32()))], names=["toxic", "near"])

    picked = examples.mapInArrow(worst, "toxic int, near array<float>").toPandas()
    return fit_margins(np.array(picked["near"].tolist(), float), picked["toxic"].to_numpy(), landmarks)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score of every document from its text alone: id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on).

    One row per input row. Null and empty texts score as a text without any
    suspicious word. Other columns are ignored.
    """

    def make() -> Callable[[str], tuple]:
        score = model.scorer()
        return lambda text: (score(text),)

    scored = map_texts(docs, id_col, text_col, make, "score double")
    return scored.select(id_col, is_held_out(F.col(id_col)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that a model trained on ``docs`` and ``labels`` scores below the threshold, all columns kept."""
    model = train_toxicity(docs, labels, text_col=text_col)

    def make() -> Callable[[str], bool]:
        score = model.scorer()
        return lambda text: score(text) < THRESHOLD

    return filter_texts(docs, text_col, make)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents in ``folder``, learnt from its labels."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, folder, "labels")))
