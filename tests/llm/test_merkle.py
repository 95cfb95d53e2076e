"""Merkle proofs against a tree built node by node."""
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sluice.llm import merkle
from sluice.llm.merkle import leaf_digest, merkle_proofs, proof_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root and each node's siblings, level by level as (left, right)."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for k in range(len(run)):
                for leaf in groups[start + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(digest(*run))
            merged.append([leaf for g in groups[start:start + 8] for leaf in g])
        nodes, groups = above, merged
    return nodes[0], paths


@pytest.mark.parametrize("block_levels", [1, 3])
def test_proofs_match_a_tree_built_node_by_node(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** block_levels)
    rng = random.Random(2)
    sizes = {None: 1, "": 2, "de": 8, "en": 9, "fr": 64, "é": 65, "zz": 600}
    rows = [(i, lang, rng.choice([None, "", "Text é", "x" * 300])) for i, lang in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows += [(None, "en", "no id"), (20, "en", "repeated id"), (21, "fr", None), (21, "fr", None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, place int, tree string")
    received = F.when(F.col("doc_id") % 3 == 0, leaf_digest(F.col("doc_id"), F.upper("text"))).otherwise(leaf_digest(F.col("doc_id"), F.col("text")))
    got = merkle_proofs(docs, ["doc_id", "text"], received=received).withColumn("proof", proof_digest(F.col("path"))).collect()
    assert len(got) == len(rows)

    def leaf(i, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)])

    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf(i, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([n[2] for n in sorted(groups[g])]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    expected = []
    for g, up in zip(names, above):
        for (_, i, node), path in zip(sorted(groups[g]), trees[g][1]):
            expected.append((node, trees[g][0], root, digest(*[left + right for left, right in path + up])))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in got) == sorted(expected)
    changed = {leaf(i, t) for i, _, t in rows if i is not None and i % 3 == 0 and t and t != t.upper()}
    assert changed and all(r.verified == (r.leaf not in changed) == (r.folded_root == root) for r in got)


def test_an_empty_table_has_no_proofs(spark):
    assert merkle_proofs(spark.createDataFrame([], "doc_id long, lang string"), ["doc_id"]).isEmpty()
