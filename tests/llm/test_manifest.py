"""Manifest proofs against a plain tree over the same rows, which are made up here."""

import hashlib

from pyspark.sql import functions as F

from rollcall.llm.manifest import FAN, FIELDS, corpus_proofs, fold, height_of, log_place, write_log

DOC = "doc_id long, text string, lang string, source string, n_chars long, proof string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + FAN]) for i in range(0, len(out[-1]), FAN)])
    return out


def test_places_in_the_log_are_those_of_the_nodes():
    for leaves in (1, 2, 8, 9, 64, 65, 100, 513):
        tree = levels([digest(str(i)) for i in range(leaves)])
        log = write_log(tree[0], height_of(leaves))
        assert len(log) == sum(map(len, tree))
        for level, nodes in enumerate(tree):
            assert [log[log_place(level, i, leaves)] for i in range(len(nodes))] == nodes


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i, f"text {i}", "en", "web", 6, "x") for i in range(4200)]  # more than one builder's leaves
    rows += [(i, "ein Text", "de", None, None, "x") for i in range(-9, 9)]
    rows += [(5000, None, None, None, None, None), (5001, "", "fr", "web", 0, None), (None, "no id", "de", "web", 5, None),
             (3, "ein Text", "de", None, None, "x")]  # a repeated row
    got = corpus_proofs(spark.createDataFrame(rows, DOC), source=F.col("source")).select(
        "doc_id", "leaf", "subroot", "root", "source", fold("leaf", "proof").alias("folded"),
        F.transform("proof", lambda p: F.concat(p["left"], p["right"])).alias("beside")).collect()
    by_lang = {}
    for r in rows:
        values = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), r))
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (values[f] for f in FIELDS)))
        by_lang.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf, r[3]))
    trees = [levels([leaf for _, _, leaf, _ in sorted(by_lang[x], key=lambda v: v[:3])]) for x in (None, "de", "en", "fr")]
    top = levels([t[-1][0] for t in trees])
    want = []
    for of_top, (lang, tree) in enumerate(zip((None, "de", "en", "fr"), trees)):
        for place, (known, doc_id, leaf, source) in enumerate(sorted(by_lang[lang], key=lambda v: v[:3])):
            beside, at = [], place
            for nodes in tree[:-1] + [None] + top[:-1]:
                if nodes is None:
                    at = of_top
                    continue
                first = at // FAN * FAN
                beside.append("".join(nodes[first:at] + nodes[at + 1:first + FAN]))
                at //= FAN
            want.append((doc_id if known else None, leaf, tree[-1][0], top[-1][0], source, top[-1][0], beside))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_one_row_and_none(spark):
    one = corpus_proofs(spark.createDataFrame([(1, "a", "en", "web", 1, None)], DOC)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert corpus_proofs(spark.createDataFrame([], DOC)).count() == 0
