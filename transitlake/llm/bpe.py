"""Byte-level BPE encoding and decoding of whole texts with a published vocabulary.

A text is cut into words by the vocabulary's pattern, and each word is merged on
its own. A short word keeps its parts and the ranks of adjacent pairs in two flat
lists: the lowest rank is looked up again and again, its boundary deleted and the
two neighbouring ranks refreshed. For the few very long words, where that scan
would take quadratic time, the same merges are taken from a heap.
"""

from __future__ import annotations

import copy
import hashlib
import heapq
import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow.fs
import regex
from pyspark.sql import DataFrame, SparkSession

from transitlake.llm.batches import map_texts
from transitlake.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How a text is cut into words: English clitics, letters, digits, other signs, white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = 1 << 40
LONG_WORD_BYTES = 200
CACHED_ENTRIES = 400_000
CACHED_CHARS = 64
#: Finds white space before a space, or a space at the end.
SPACE_RUN = regex.compile(r"\s | \Z").search


def byte_characters() -> dict[str, int]:
    """The printable stand-in character of each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, source: str):
        data = json.loads(source)
        of_char = byte_characters()
        vocabulary = data["model"]["vocab"]
        to_bytes = lambda token: bytes(of_char[c] for c in token)
        self.token_bytes = {number: to_bytes(token) for token, number in vocabulary.items()}
        self.byte_ids = [0] * 256
        for char, byte in of_char.items():
            self.byte_ids[byte] = vocabulary[char]
        merges = data["model"]["merges"]
        self.rank_of = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(merges)}
        self.merged_id = [vocabulary[left + right] for left, right in merges]
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.token_bytes |= {number: text.encode() for text, number in self.special.items()}
        self.id_bytes = [number.to_bytes(4, "little") for number in range(max(self.token_bytes) + 1)]
        self.find_words = regex.compile(WORD_PATTERN).findall
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if self.special else None
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def for_task(self) -> BytePairCodec:
        """The same codec with its own memory of words, which ends with the task that fills it."""
        own = copy.copy(self)
        own.words, own.spaced = {}, {}
        return own

    def merge_short(self, parts: list[int]) -> list[int]:
        """Merge by repeated scans over the flat list of adjacent ranks."""
        known, merged_id = self.rank_of.get, self.merged_id
        ranks = [known(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            k = ranks.index(best)
            parts[k] = merged = merged_id[best]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = known((parts[k - 1], merged), NO_MERGE)
            if k < len(ranks):
                ranks[k] = known((merged, parts[k + 1]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, with candidates in a heap and links between parts."""
        known, end = self.rank_of.get, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, k, *pair) for k, pair in enumerate(zip(parts, parts[1:])) if (rank := known(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k, left, right = heapq.heappop(heap)
            nxt = after[k]
            if parts[k] != left or nxt == end or parts[nxt] != right:
                continue  # one of the two has been merged meanwhile
            parts[k], parts[nxt] = self.merged_id[rank], -1
            after[k] = after[nxt]
            if after[k] < end:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < end and (rank := known((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (rank, a, parts[a], parts[b]))
        return [part for part in parts if part >= 0]

    def merge_word(self, word: str) -> bytes:
        """Ids of one word of the pattern."""
        parts = [self.byte_ids[b] for b in word.encode()]
        merged = self.merge_short(parts) if len(parts) <= LONG_WORD_BYTES else self.merge_long(parts)
        return b"".join([self.id_bytes[part] for part in merged])

    def encode_word(self, word: str) -> bytes:
        """The same, remembered."""
        return self.keep(self.words, word, self.merge_word(word))

    def encode_spaced(self, part: str) -> bytes:
        """Ids of a space and the text up to the next one, remembered once if they are one word."""
        known, words = self.words.get, self.find_words(" " + part)
        encode = self.merge_word if len(words) == 1 else self.encode_word
        ids = b"".join([known(word) or encode(word) for word in words])
        return self.keep(self.spaced, part, ids)

    @staticmethod
    def keep(cache: dict[str, bytes], key: str, ids: bytes) -> bytes:
        if len(key) <= CACHED_CHARS:
            if len(cache) >= CACHED_ENTRIES:
                cache.clear()
            cache[key] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for piece in self.split_special(text) if self.split_special else [text]:
            if piece in self.special:
                out.append(self.id_bytes[self.special[piece]])
            elif piece[:1] == " " or SPACE_RUN(piece):
                known = self.words.get
                out.extend([known(word) or self.encode_word(word) for word in self.find_words(piece)])
            else:  # no word of the pattern spans a change from other signs to a space
                known = self.spaced.get
                first, *rest = piece.split(" ")
                out.extend(map(self.encode_word, self.find_words(first)))
                out.extend([known(part) or self.encode_spaced(part) for part in rest])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that form no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file; ``path`` is a local path or a file-system URI."""
    files, name = pyarrow.fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path))
    with files.open_input_stream(name) as stream:
        return BytePairCodec(stream.read().decode())


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{VOCABULARY_FILE}"


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, one row per input row: id, ``n_tokens``, ``ids`` (array of int).

    A null or empty text has no tokens.
    """

    def make() -> Callable[[str], tuple]:
        codec = load_codec(vocabulary).for_task()

        def encode(text: str) -> tuple:
            ids = codec.encode(text)
            return len(ids) // 4, np.frombuffer(ids, "<i4")

        return encode

    return map_texts(docs, id_col, text_col, make, "n_tokens long, ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both, one row per input row.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded text in UTF-8. A null or empty text has
    no tokens, and both digests are those of no bytes.
    """

    def make() -> Callable[[str], tuple]:
        codec = load_codec(vocabulary).for_task()

        def digests(text: str) -> tuple:
            ids = codec.encode(text)
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

        return digests

    return map_texts(docs, id_col, text_col, make, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents in ``folder``."""
    return round_trip_digests(read_table(spark, folder, "documents"), vocabulary_path())
