"""Hash trees equal those built by plain Python over the same rows."""

import hashlib
import zlib

import pytest

from termtally.llm import manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, columns=manifest.COLUMNS):
    values = [None if row[c] is None else str(row[c]) for c in columns]
    return _h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _fold(nodes, found, fan_out):
    """Root of ``nodes``, each node's siblings, and the root if its own digest is ``found``."""
    siblings, found, place = [[] for _ in nodes], list(found), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % fan_out
            before, after = nodes[first:at], nodes[at + 1:first + fan_out]
            siblings[i] += before + after
            found[i] = _h(*before, found[i], *after)
        place = [at // fan_out for at in place]
        nodes = [_h(*nodes[i:i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0], siblings, found


def _expected(rows, fan_out=3):
    groups = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees, out = {}, []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r["doc_id"], _leaf(r)))
        found = [_leaf({**r, "text": r["text"].replace("\n", "")})
                 if r["text"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 else _leaf(r)
                 for r in members]
        trees[name] = members, *_fold([_leaf(r) for r in members], found, fan_out)
    subroots = [trees[name][1] for name in names]
    for i, name in enumerate(names):
        members, subroot, siblings, found = trees[name]
        for row, others, node in zip(members, siblings, found):
            root, upper, folded = _fold(subroots, [*subroots[:i], node, *subroots[i + 1:]], fan_out)
            out.append((row["doc_id"], _leaf(row), subroot, root, _h(*others, *upper[i]), folded[i], folded[i] == root))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_equal_plain_python(spark, data_root, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
    got = sorted(map(tuple, manifest.document_manifest(spark, f"{data_root}/{folder}").collect()))
    assert got == _expected(rows)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("fan_out", [2, 3, 5])
def test_any_fan_out_and_group_size(spark, fan_out):
    rows = [{"doc_id": i, "source": f"s{n}", "lang": None, "n_chars": i, "text": "a\nb"}
            for n in (1, 2, 3, 4, 9, 10, 28) for i in range(n)]
    docs = spark.createDataFrame([tuple(r.values()) for r in rows],
                                 "doc_id long, source string, lang string, n_chars int, text string")
    leaves = docs.withColumn("leaf", manifest.leaf_digest(*[docs[c] for c in manifest.COLUMNS]))
    got = manifest.with_proofs(leaves, fan_out=fan_out)
    got = got.withColumn("found", manifest.root_from(got.leaf, got.proof)).collect()
    assert len(got) == len(rows)
    assert {r.found.hex() for r in got} == {r.root.hex() for r in got} == {_expected(rows, fan_out)[0][3]}


def test_odd_tables(spark):
    schema = "doc_id long, source string, leaf binary, at int, `group` string, `a.b` int, root string"
    none = manifest.with_proofs(spark.createDataFrame([], schema))
    assert none.count() == 0
    rows = [(None, None, b"x", 1, "g", 2, "r"), (5, "", b"x", 1, "g", 2, "r"), (5, "", b"x", 1, "g", 2, "r")]
    got = manifest.with_proofs(spark.createDataFrame(rows, schema)).collect()
    assert [(r["doc_id"], r["group"], r["a.b"]) for r in got].count((5, "g", 2)) == 2
    assert len(got) == 3 and len({r.root for r in got}) == 1
    assert got[0].root != "r"
