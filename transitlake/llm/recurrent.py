"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts come from all training documents. The network predicts the frequent
words one by one and every other word by its group, formed from its first two
bytes; within a group a word has its share of the counts. The output is factored
into classes, so a prediction costs two small softmaxes. The network is trained by
truncated backpropagation on all training documents: they are dealt into shards, a
copy of the network learns from each, and the copies are averaged after every pass.
It then reads each document from start to end, carrying its state from window to window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.batches import column, slices
from transitlake.llm.tables import Workspace
from transitlake.sources.tables import read_table

#: Output words: CLASSES groups of CLASS_SIZE. Number 0 is the end of a text, the next ones stand for groups of other words.
CLASSES, CLASS_SIZE = 32, 32
GROUPS = 64
UNITS = 16
WINDOW = 16
#: Tokens, on average, that one copy of the network learns from in a pass; more text makes more copies.
SHARD_TOKENS = 3_000_000
EPOCHS, RATE = 3, 0.008
#: Streams read side by side in training; more text makes more of them, so that a pass has about STEPS windows.
STREAMS, STEPS = 96, 650
#: Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 200_000
SMOOTHING = 0.1
END = b""
#: Documents whose words are looked up together, and most that are scored at once.
READ_TOGETHER = 2048
BATCH_TOKENS, BATCH_DOCUMENTS = 5_000_000, 10_000
#: Texts read side by side and words scored together, few enough for a processor's cache.
SIDE_BY_SIDE, CACHED_ROWS = 512, 8192
ONES = np.ones(CLASS_SIZE, np.float32)


def group_of(word: bytes) -> int:
    return 1 + zlib.crc32(word[:2]) % GROUPS


def groups_of(words: pa.Array) -> np.ndarray:
    """:func:`group_of` each of the words."""
    starts = pc.binary_slice(words, 0, 2).dictionary_encode()
    return np.array([group_of(start) for start in starts.dictionary.to_pylist()], np.int32)[starts.indices.to_numpy()]


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in one row, and where each text's words begin and the last one's end."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, ends = lists.flatten().cast(pa.binary()), np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty piece
    return words.filter(real), np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][ends]


def is_held_out(id_column: Column) -> Column:
    """Documents the model does not learn from: a tenth, by the checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))


#: Weights by name; the last row of "class" and of each class in "word" is the bias.
SHAPES = {
    "words": (CLASSES * CLASS_SIZE, 3 * UNITS), "state": (UNITS, 3 * UNITS),
    "class": (UNITS + 1, CLASSES), "word": (CLASSES, UNITS + 1, CLASS_SIZE),
}


def named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of a row of all weights, as views into it."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES.values()])[:-1]
    return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends), strict=True)}


class Places:
    """Words in the order of their classes, so that the rows of one class lie together."""

    def __init__(self, words: np.ndarray):
        self.kind, place = np.divmod(words.astype(np.int16), np.int16(CLASS_SIZE))
        self.order = np.argsort(self.kind, kind="stable")
        ends = np.r_[0, np.cumsum(np.bincount(self.kind, minlength=CLASSES))]
        self.of_class = [slice(*pair) for pair in zip(ends[:-1], ends[1:])]
        self.hot = np.arange(len(words)) * CLASS_SIZE + place[self.order]  # where each word is in the rows of its class


class GatedNetwork:
    """A gated recurrent layer between a word table and a class-factored softmax.

    While it learns, arrays of units are laid out as steps x units x streams, so that
    each gate is one contiguous block and a step takes few calls.
    """

    def __init__(self, counts: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        share = np.log((counts + SMOOTHING).reshape(CLASSES, CLASS_SIZE))
        total = np.logaddexp.reduce(share, axis=1)
        draw = lambda *shape: rng.normal(0, 0.1, shape)
        self.load(np.concatenate([part.reshape(-1) for part in (
            draw(CLASSES * CLASS_SIZE, 3 * UNITS), draw(UNITS, 3 * UNITS) * 3,
            np.vstack([draw(UNITS, CLASSES), total - np.logaddexp.reduce(total)]),
            np.concatenate([draw(CLASSES, UNITS, CLASS_SIZE), (share - total[:, None])[:, None]], axis=1),
        )]))

    def step(self, h: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The next state of each text after reading a word."""
        x, u = np.take(self.p["words"], word, axis=0), h @ self.p["state"]
        gates = x[:, : 2 * UNITS] + u[:, : 2 * UNITS]
        gates *= 0.5  # sigmoid(x) is tanh(x / 2) / 2 + 1 / 2
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        new = gates[:, UNITS:] * u[:, 2 * UNITS :]
        new += x[:, 2 * UNITS :]
        np.tanh(new, out=new)
        after = h - new
        after *= gates[:, :UNITS]
        after += new
        return after

    def log_probabilities(self, h: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each word after the state beside it (which ends with 1)."""
        kind, place = np.divmod(word.astype(np.int16), np.int16(CLASS_SIZE))
        order = np.argsort(kind, kind="stable")
        rows, kind, place = np.take(h, order, axis=0), kind[order], place[order]
        logits, numbers = rows @ self.p["class"], np.arange(len(rows))
        found = logits[numbers, kind]
        sums = np.exp(logits, out=logits) @ ONES
        ends = np.searchsorted(kind, np.arange(CLASSES + 1, dtype=np.int16))
        for c in np.flatnonzero(np.diff(ends)):
            own = slice(ends[c], ends[c + 1])
            logits = rows[own] @ self.p["word"][c]
            found[own] += logits[numbers[: len(logits)], place[own]]
            sums[own] *= np.exp(logits, out=logits) @ ONES
        result = np.empty_like(found)
        result[order] = found - np.log(sums)
        return result

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text (word numbers that end with 0)."""
        order, result = np.argsort([-len(text) for text in texts], kind="stable"), np.empty(len(texts))
        for begin in range(0, len(texts), SIDE_BY_SIDE):
            group = order[begin : begin + SIDE_BY_SIDE]
            result[group] = self.score_together([texts[k] for k in group])
        return result

    def score_together(self, texts: list[np.ndarray]) -> np.ndarray:
        """As :meth:`score` for texts that are read side by side, the longest first."""
        sizes = np.array([len(text) for text in texts])
        flat, starts = np.concatenate(texts), np.r_[0, np.cumsum(sizes)[:-1]]
        totals, h = np.zeros(len(texts)), np.zeros((len(texts), UNITS), np.float32)
        active = np.searchsorted(-sizes, -np.arange(sizes.max()), side="left")  # texts longer than t
        begin = 0
        while begin < len(active):
            counts = active[begin : begin + max(1, CACHED_ROWS // active[begin])]
            ends = np.r_[0, np.cumsum(counts)]
            states, words = np.ones((ends[-1], UNITS + 1), np.float32), np.empty(ends[-1], np.int32)
            for t, n in enumerate(counts):
                own = slice(ends[t], ends[t + 1])
                h = h[:n]
                states[own, :UNITS] = h
                words[own] = flat[starts[:n] + (begin + t)]
                h = self.step(h, words[own])
            found = self.log_probabilities(states, words)
            for t, n in enumerate(counts):
                totals[:n] += found[ends[t] : ends[t + 1]]
            begin += len(counts)
        return totals

    def output_gradients(self, states: np.ndarray, places: Places, g: dict[str, np.ndarray]) -> np.ndarray:
        """Gradients of the mean loss after ``states`` (rows that end with 1): those of the softmaxes go to ``g``, those of the states are returned."""
        p, scale = self.p, np.float32(1 / len(states))
        d = states @ p["class"]
        np.exp(d, out=d)
        d *= (scale / (d @ ONES))[:, None]
        d.reshape(-1)[np.arange(len(d)) * CLASSES + places.kind] -= scale
        np.matmul(states.T, d, out=g["class"])
        up = d @ p["class"][:UNITS].T
        rows, inner = np.take(states, places.order, axis=0), np.empty_like(up)
        for own, weights in zip(places.of_class, p["word"]):
            np.matmul(rows[own], weights, out=d[own])
        np.exp(d, out=d)
        d *= (scale / (d @ ONES))[:, None]
        d.reshape(-1)[places.hot] -= scale
        for own, weights, change in zip(places.of_class, p["word"], g["word"]):
            np.matmul(rows[own].T, d[own], out=change)
            np.matmul(d[own], weights[:UNITS].T, out=inner[own])
        up[places.order] += inner
        return up

    def gradients(self, h: np.ndarray, words: np.ndarray, g: dict[str, np.ndarray]) -> np.ndarray:
        """Put the gradients of the mean loss over one window (words: steps x streams) into ``g``; the state after it."""
        p, (steps, streams) = self.p, words.shape
        shape = steps, UNITS, streams
        inputs = np.ascontiguousarray(np.take(p["words"], words, axis=0).transpose(0, 2, 1))
        mixing = p["state"].T.copy()
        inputs[:, : 2 * UNITS] *= 0.5  # sigmoid(x) is tanh(x / 2) / 2 + 1 / 2
        mixing[: 2 * UNITS] *= 0.5
        goes_on = (words != 0).astype(np.float32)[:, None]  # a new text starts from nothing
        states, gates, new = np.empty((steps + 1, *shape[1:]), np.float32), np.empty((steps, 2 * UNITS, streams), np.float32), np.empty(shape, np.float32)
        mixed = np.empty((steps, 3 * UNITS, streams), np.float32)
        states[0] = h
        for before, after, x, u, gate, n, on in zip(states, states[1:], inputs, mixed, gates, new, goes_on):
            np.matmul(mixing, before, out=u)
            np.add(x[: 2 * UNITS], u[: 2 * UNITS], out=gate)
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            np.multiply(gate[UNITS:], u[2 * UNITS :], out=n)
            n += x[2 * UNITS :]
            np.tanh(n, out=n)
            np.subtract(before, n, out=after)
            after *= gate[:UNITS]
            after += n
            after *= on
        before, z, r = states[:-1], gates[:, :UNITS], gates[:, UNITS:]
        rows = np.ones((steps, streams, UNITS + 1), np.float32)
        rows[:, :, :UNITS] = before.transpose(0, 2, 1)
        places = Places(words.reshape(-1))
        up = self.output_gradients(rows.reshape(-1, UNITS + 1), places, g)
        up = np.ascontiguousarray(up.reshape(steps, streams, UNITS).transpose(0, 2, 1))

        # all that a step passes back is in proportion to what reaches its state
        slope = (1 - z) * (1 - new * new)
        factors = np.empty((steps, 3, UNITS, streams), np.float32)
        factors[:, 0] = (before - new) * z * (1 - z)
        factors[:, 2] = slope * r
        factors[:, 1] = factors[:, 2] * (1 - r) * mixed[:, 2 * UNITS :]
        reached, deltas, back = np.empty(shape, np.float32), np.empty_like(factors), np.zeros(shape[1:], np.float32)
        flat = deltas.reshape(steps, 3 * UNITS, streams)
        for t in range(steps - 1, -1, -1):
            own = np.multiply(back, goes_on[t], out=reached[t])
            np.multiply(own, factors[t], out=deltas[t])
            back = p["state"] @ flat[t]
            back += own * z[t]
            back += up[t]
        g["state"][:] = (before @ flat.transpose(0, 2, 1)).sum(axis=0)
        np.multiply(reached, slope, out=deltas[:, 2])
        rows = np.take(flat.transpose(0, 2, 1).reshape(-1, 3 * UNITS), places.order, axis=0)
        hot = np.zeros((len(rows), CLASS_SIZE), np.float32)
        hot.reshape(-1)[places.hot] = 1
        for own, change in zip(places.of_class, g["words"].reshape(CLASSES, CLASS_SIZE, 3 * UNITS)):
            np.matmul(hot[own].T, rows[own], out=change)
        return states[-1]

    def fit(self, texts: list[np.ndarray], epoch: int) -> None:
        """One pass of truncated backpropagation over texts laid end to end in parallel streams, with Adam steps."""
        flat = np.concatenate(texts)
        streams = max(STREAMS, len(flat) // (STEPS * WINDOW))
        streams = max(1, min(streams, len(flat) // (100 * WINDOW)))  # few texts still give enough steps
        steps = len(flat) // streams
        lanes = np.ascontiguousarray(flat[: steps * streams].reshape(streams, steps).T)
        mean, spread, g, change = np.zeros((4, len(self.flat)), np.float32)
        parts = named(g)
        windows, h = -(-steps // WINDOW), np.zeros((UNITS, streams), np.float32)
        for count in range(1, windows + 1):
            h = self.gradients(h, lanes[(count - 1) * WINDOW : count * WINDOW], parts)
            rate = RATE * (1 - 0.9 * (epoch + count / windows) / EPOCHS)
            mean *= 0.9
            mean += np.multiply(g, 0.1, out=change)
            spread *= 0.99
            g *= g
            g *= 0.01
            spread += g
            np.sqrt(spread, out=change)
            change *= 1 / np.sqrt(1 - 0.99**count)
            change += 1e-6
            np.divide(mean, change, out=change)
            change *= rate / (1 - 0.9**count)
            self.flat -= change

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return self.flat.copy()

    def load(self, weights: np.ndarray) -> None:
        """Take over weights as :meth:`weights` gives them."""
        self.flat = weights.astype(np.float32)
        self.p = named(self.flat)


def fit_in_shards(texts: DataFrame, shards: int, output_counts: np.ndarray) -> np.ndarray:
    """Weights of a network fitted on all ``texts``: shard (below ``shards``), place (their order), numbers (16-bit word numbers).

    In each pass, one task per shard trains a copy of the network on the texts
    of its shard; the next pass starts from the copies' mean, weighted by tokens.
    """
    spark, weights = texts.sparkSession, GatedNetwork(output_counts).weights()
    dealt = texts.repartitionById(shards, "shard").sortWithinPartitions("place").select("numbers")
    for epoch in range(EPOCHS):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], start=start, epoch=epoch) -> Iterator[pa.RecordBatch]:
            own = [np.frombuffer(numbers, "<u2").astype(np.int32) for batch in batches for numbers in column(batch, "numbers")]
            if own:
                network = GatedNetwork(output_counts)
                network.load(start.value)
                network.fit(own, epoch)
                learnt = network.weights().astype(float)
                tokens = np.full(len(learnt), sum(map(len, own)), float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(learnt), dtype=np.int32)), pa.array(learnt * tokens), pa.array(tokens)], names=["slot", "value", "tokens"])

        learnt = dealt.mapInArrow(learn, "slot int, value double, tokens double").groupBy("slot").agg((F.sum("value") / F.sum("tokens")).alias("value")).toPandas()
        weights = weights.copy()
        weights[learnt["slot"].to_numpy()] = learnt["value"].to_numpy()
    return weights


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs in ``docs`` (a column text): word, n. Every text ends with the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, READ_TOGETHER):
            counts = pc.value_counts(words_of(batch.column(0))[0])
            ends = pa.array([END], pa.binary()), pa.array([batch.num_rows], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(pair) for pair in zip(counts.flatten(), ends)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def least_held_count(counts: DataFrame) -> int:
    """The least count for which at most ``HELD_WORDS`` words are as frequent; found from how many words have each count."""
    up_to = F.least(F.col("n"), F.lit(10_000)).alias("n")  # at most 10,000 rows; few words are more frequent
    words, least = 0, 10_001
    for row in counts.groupBy(up_to).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect():
        words += row["words"]
        if words > HELD_WORDS:
            break
        least = row["n"]
    return least


def document_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every document, one row per input row.

    A-Z are lower-cased; tokens are the runs without ASCII white space and one
    end. ``base_score`` is the score of independent words by smoothed counts,
    ``score`` the network's. ``held_out`` documents are not learnt from;
    ``n_known`` counts tokens seen in training and ``train_tokens`` all training
    tokens. Null and empty texts consist of the end only. Repeated rows are scored
    each on its own, and other columns are ignored. Without training documents all
    words are equally unlikely.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "likelihood")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    training = rows.where(~is_held_out(F.col("id")))
    counts = work.store(count_words(training), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    group = (F.lit(1) + F.pmod(F.crc32(F.substring("word", 1, 2)), F.lit(GROUPS))).cast("int")
    held = counts.where(F.col("n") >= least_held_count(counts)).collect()
    held.sort(key=lambda row: (-row["n"], row["word"]))
    words = [bytes(row["word"]) for row in held]
    held_counts = np.array([row["n"] for row in held] + [0], float)
    own = [k for k, word in enumerate(words) if word != END][: CLASSES * CLASS_SIZE - 1 - GROUPS]

    numbers = np.array([group_of(word) if word != END else 0 for word in words] + [0], np.int32)
    numbers[own] = np.arange(len(own)) + 1 + GROUPS
    grouped = np.zeros((2, CLASSES * CLASS_SIZE))  # tokens and distinct words of each group, without those predicted one by one
    for row in counts.where(F.length("word") > 0).groupBy(group.alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        grouped[:, row["g"]] = row["n"], row["v"]
    np.subtract.at(grouped[0], [group_of(words[k]) for k in own], held_counts[own])
    np.subtract.at(grouped[1], [group_of(words[k]) for k in own], 1)
    group_size = np.log10(grouped[0] + SMOOTHING * (grouped[1] + 1))
    output_counts = grouped[0].copy()
    output_counts[0] = sum(held_counts[k] for k, word in enumerate(words) if word == END)
    output_counts[numbers[own]] = held_counts[own]
    in_group = (numbers >= 1) & (numbers <= GROUPS)
    inner = np.where(in_group, np.log10(held_counts + SMOOTHING) - group_size[numbers], 0.0)
    base = np.log10((held_counts + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
    shared = spark.sparkContext.broadcast((words, numbers, inner, base, held_counts > 0))  # bounded by HELD_WORDS

    def read(texts: pa.Array, held_words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """The words of all texts: their places among the held words (-1: not held), the network's numbers, where each text begins, and the words not held."""
        tokens, ends = words_of(texts)
        at = pc.fill_null(pc.index_in(tokens, value_set=held_words), -1).to_numpy()
        number, other = shared.value[1][at], tokens.filter(pa.array(at < 0))
        number[at < 0] = groups_of(other)
        return at, number, ends, other

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_words = pa.array(shared.value[0], pa.binary())
        for batch in slices(batches, READ_TOGETHER):
            _, number, ends, _ = read(batch.column(1), held_words)
            numbers = np.split(np.insert(number, ends[1:], 0).astype("<u2"), (ends + np.arange(len(ends)))[1:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([own.tobytes() for own in numbers], pa.binary())], names=["place", "numbers"])

    shards = max(1, round(total / SHARD_TOKENS))
    encoded = training.select(F.xxhash64("id", "text").alias("place"), "text").mapInArrow(encode, "place long, numbers binary")
    encoded = work.store(encoded.withColumn("shard", F.pmod("place", F.lit(shards)).cast("int")), "encoded")
    weights = fit_in_shards(encoded, shards, output_counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, (held, _, inner, base, known) = GatedNetwork(output_counts), shared.value
        network.load(weights)
        held_words = pa.array(held, pa.binary())
        end = held.index(END) if END in held else -1
        row, parts, texts, held_tokens = TaskContext.get().partitionId() << 33, [], [], 0

        def give() -> pa.RecordBatch:
            whole = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            return whole.set_column(6, "score", pa.array(whole.column(6).to_numpy() + network.score(texts) / np.log(10)))

        for batch in slices(batches, READ_TOGETHER):
            at, number, ends, other = read(batch.column(1), held_words)
            sizes, rare = np.diff(ends), at < 0
            of_text = np.repeat(np.arange(len(sizes)), sizes)
            total_of = lambda values: np.bincount(of_text, values, len(sizes))
            parts.append(pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.arange(row, row + len(sizes))), pa.array(sizes + 1), pa.array(total_of(~rare).astype(np.int64) + int(known[end])),
                pa.array(total_of(np.where(rare, 0, base[at])) + base[end]),
                pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)][ends], pa.int32()), other),
                pa.array(total_of(np.where(rare, -group_size[number], inner[at]))),
            ], names=["id", "row", "n_tokens", "n_known", "base_score", "rare", "score"]))
            texts += np.split(np.insert(number, ends[1:], 0), (ends + np.arange(len(ends)))[1:-1])
            row, held_tokens = row + len(sizes), held_tokens + len(number)
            if held_tokens > BATCH_TOKENS or len(texts) >= BATCH_DOCUMENTS:
                yield give()
                parts, texts, held_tokens = [], [], 0
        if texts:
            yield give()

    kind = rows.schema["id"].dataType.simpleString()
    scored = work.store(rows.mapInArrow(score, f"id {kind}, row long, n_tokens long, n_known long, base_score double, rare array<binary>, score double"), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"), F.count("n").alias("known"), F.count("*").alias("size"))
    joined = scored.drop("rare").join(rare, "row", "left").fillna(0, ["logs", "known", "size"])
    return joined.select(
        F.col("id").alias(id_col), is_held_out(F.col("id")).alias("held_out"), "n_tokens", (F.col("n_known") + F.col("known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("logs") - F.col("size") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (F.col("score") + F.col("logs")).alias("score"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of all documents in ``folder``."""
    return document_likelihood(read_table(spark, folder, "documents"))
