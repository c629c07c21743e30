"""The manifest against trees built in plain Python."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import manifest

SCHEMA = "doc_id long, lang string, text string, received string, part string, tree string"
NO_ROWS = []


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and what stands left and right of each leaf's path."""
    paths, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for side in range(len(nodes[i:i + 2])):
                for leaf in below[i + side]:
                    paths[leaf].append((nodes[i:i + side], nodes[i + side + 1:i + 2]))
        below = [sum(below[i:i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    ordered = [sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, row_digest(*r[:3])))
               for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [tree([row_digest(*r[:3]) for r in own]) for own in ordered]
    root, tops = tree([subroot for subroot, _ in trees])
    for own, (subroot, paths), top in zip(ordered, trees, tops, strict=True):
        for r, path in zip(own, paths, strict=True):
            claim = row_digest(*r[:2], r[3])
            for left, right in path + top:
                claim = digest(*left, claim, *right)
            proof = digest(*[x for pair in path + top for side in pair for x in side])
            yield r[0], row_digest(*r[:3]), subroot, root, proof, claim, claim == root


def checked(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    return manifest.check_rows(docs, ("doc_id", "lang", "text"), ("doc_id", "lang", "received"), "lang", "doc_id", keep=("doc_id",))


@pytest.mark.parametrize(("levels", "part"), [(10, 4096), (2, 5)])
def test_proofs_equal_those_of_plain_trees(spark, monkeypatch, levels, part):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "PART", part)
    rows = [(i, ["en", "de", None, "é"][i % 7 % 4], f"text {i}", f"text {i}" + "!" * (i % 5 == 0)) for i in range(61)]
    rows += [(None, "en", None, None), (None, "en", "x", None), (3, "en", "twice", "twice"), (3, "en", "twice", "twice"), (70, "alone", "", "")]
    result = [tuple(r) for r in checked(spark, rows).collect()]
    assert sorted(result, key=str) == sorted(plain(rows), key=str)


def test_one_row_is_its_own_root(spark):
    [row] = checked(spark, [(1, "en", "a", "a")]).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest()


def test_empty_table(spark):
    assert checked(spark, NO_ROWS).collect() == []


def test_some_rows_are_proven_alone(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    made = manifest.build_manifest(docs, manifest.row_hash(F.col("doc_id")), "lang", "doc_id", keep=("doc_id",))
    some = made.leaves.where("kept.doc_id in (0, 41, 99)").withColumn("claimed", F.col("leaf"))
    assert [r.verified for r in manifest.prove_rows(made, some).collect()] == [True] * 3


def test_only_nodes_that_cannot_be_derived_are_looked_up():
    lacking = {level: places.tolist() for level, places in manifest._lacking(np.arange(4, 8), 11)}
    assert lacking == {0: [], 1: [], 2: [0], 3: [1]}
