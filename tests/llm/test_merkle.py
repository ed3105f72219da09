"""The Merkle manifest against a tree built row by row."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from transitlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position int"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def climbed(nodes: list[tuple[str, list]]) -> tuple[str, list]:
    """The root over nodes (digest, proofs below it), each proof a list that receives the siblings of every level."""
    while len(nodes) > 1:
        runs = [nodes[k : k + 3] for k in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, proofs) in enumerate(run):
                for proof in proofs:
                    proof.extend(other for j, (other, _) in enumerate(run) if j != k)
        nodes = [(digest(*[d for d, _ in run]), [proof for _, proofs in run for proof in proofs]) for run in runs]
    return nodes[0]


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Per row: doc_id, leaf, subroot, root, digest of the proof."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    subroots, found = [], []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        leaves = [(doc_id, own, []) for _, _, own, doc_id in sorted(groups[source], key=lambda x: x[:3])]
        subroots.append(climbed([(own, [proof]) for _, own, proof in leaves]))
        found += [(doc_id, own, subroots[-1][0], proof) for doc_id, own, proof in leaves]
    root = climbed(subroots)[0]
    return [(doc_id, own, subroot, root, digest(*proof)) for doc_id, own, subroot, proof in found]


@pytest.mark.parametrize("sizes", [[1], [4], [1, 1], [3, 1, 10, 28, 2]])
def test_equals_brute_force(spark, sizes):
    names = [None, "é", "Z", "", "a"]
    rows = [(k * 37 % 101, name, None if k % 3 else "en", k, f"text {k}\n") for j, name in enumerate(names[: len(sizes)]) for k in range(j, j + sizes[j])]
    rows += [(7, "Z", None, None, None), (7, "Z", None, None, None), (None, "Z", "fr", 1, ""), (7, "Z", "fr", 1, "é" * 9)] * (len(sizes) > 2)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    proofs = merkle.manifest(docs, keep=["tree"])
    found = proofs.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")), merkle.folded(F.col("leaf"), F.col("path")), "tree").collect()
    assert sorted([tuple(row[:5]) for row in found], key=str) == sorted(brute_force(rows), key=str)
    assert all(row[5] == row["root"] and row["tree"] == "x" for row in found)
    altered = proofs.select(merkle.folded(F.sha2("leaf", 256), F.col("path")).alias("folded"), "root")
    assert altered.where("folded = root").count() == 0


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
