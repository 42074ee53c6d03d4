"""Merkle manifests against a plain recursive one, on small made-up rows."""

from hashlib import sha256

from corpdata.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, found_text string, tree string, leaf string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, at):
    for k, nodes in enumerate(levels[:-1]):
        i = at >> k
        yield nodes[i - i % 2:i], nodes[i + 1:i - i % 2 + 2]


def _expected(rows):
    """By (id, leaf): subroot, root, digest of the proof and root of the copy."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:5]))) for lang in langs]
    levels = [_levels([_leaf(r[:5]) for r in tree]) for tree in trees]
    top = _levels([tree[-1][0] for tree in levels])
    out = {}
    for j, tree in enumerate(trees):
        for i, row in enumerate(tree):
            siblings = [*_siblings(levels[j], i), *_siblings(top, j)]
            node = _leaf(row[:4] + row[5:6])
            for before, after in siblings:
                node = _hash(*before, node, *after)
            out[row[0], levels[j][0][i]] = levels[j][-1][0], top[-1][0], _hash(*(x for b, a in siblings for x in b + a)), node
    return out


def test_proofs_lead_to_the_root(spark):
    """One tree is higher than the distance between stored levels."""
    rows = [(i, f"s{i % 3}", "en" if i % 9 else ("de", "é")[i % 2], i, f"text {i}", f"text {i}", "x", "y")
            for i in range(1000, 2500)]
    rows += [(100, None, None, None, None, None, "x", "y"), (101, "", None, 0, "", None, "x", "y"),
             (None, "a", "en", 1, "no id", "no id", "x", "y"), (1003, "a", "en", 1, "same id", "same id", "x", "y"),
             (102, "a", "fr", 5, "漢字 " * 5000, "changed", "x", "y")]
    got = manifest.check_documents(spark.createDataFrame(rows, DOCS), {"text": "found_text"}).collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256, r.folded_root) == want[r.doc_id, r.leaf]
        assert r.verified == (r.doc_id not in (101, 102))


def test_single_row_and_no_rows(spark):
    one = manifest.check_documents(spark.createDataFrame([(1, "s", "en", 1, "a", "a", "", "")], DOCS)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == _hash()
    assert manifest.check_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_rows_have_a_leaf_each(spark):
    rows = [(1, "s", "en", 1, "a", "a", "", "")] * 3
    got = manifest.check_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 3 and all(r.verified for r in got) and len({r.root for r in got}) == 1
