import hashlib
import random

from pyspark.sql import functions as F
from vaultweave.llm import merkle

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root and each leaf's siblings, level by level."""
    paths, way = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(way):
            run = i // 16 * 16
            paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 16])))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        way = [i // 16 for i in way]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for i, source, text in rows:
        groups.setdefault(source, []).append(((i is not None, i or 0), leaf_of((i, source, text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [([leaf for _, leaf in sorted(groups[n])], *tree([leaf for _, leaf in sorted(groups[n])])) for n in names]
    root, above = tree([subroot for _, subroot, _ in trees])
    return sorted((leaf, subroot, root, tuple(path + up)) for (leaves, subroot, paths), up in zip(trees, above) for leaf, path in zip(leaves, paths))


def found(spark, rows, parts=7, levels=4):
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumn("path", F.lit("odd")).repartition(parts)
    return merkle.proofs(docs, merkle.row_digest(F.col("id"), F.col("source"), F.col("text")), "id", "source", levels)


def as_rows(df):
    return sorted((r["leaf"], r["subroot"], r["root"], tuple((s["before"], s["after"]) for s in r["path"])) for r in df.collect())


def test_proofs_equal_plain_trees(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["web", "web", "books", "Éa", "", None]), rng.choice(["Text", "", None, "é" * 40])) for i in range(900)]
    rows += [(2000 + i, f"s{i}", "alone") for i in range(40)] + [rows[3]] * 5 + [(None, "web", "x"), (None, None, None)]
    want = expected(rows)
    assert as_rows(found(spark, rows)) == want
    assert as_rows(found(spark, rows, 3, 2)) == want  # subtrees of 16 leaves, so that trees have several tiers


def test_large_tree_and_changed_rows(spark):
    rows = [(i, "web", f"Text {i}") for i in range(4097)] + [(5000, "b", "Text")]
    proofs = found(spark, rows)
    assert as_rows(proofs) == expected(rows)
    now = F.when(F.col("row.id") % 7 == 0, F.sha2(F.lit(b"changed"), 256)).otherwise(F.col("leaf"))
    checked = proofs.select(F.col("row.id"), (merkle.folded(now, F.col("path")) == F.col("root")).alias("verified")).collect()
    assert all(r["verified"] == (r["id"] % 7 != 0) for r in checked) and len(checked) == len(rows)


def test_addresses_keep_lower_subtrees_together():
    levels = merkle.addresses(4)
    assert sorted(x for level in levels for x in level) == list(range(merkle.size_of(4)))
    assert levels[2][5] == 17 + 5 * 17 and list(levels[3][5 * 16:6 * 16]) == list(range(17 + 5 * 17 + 1, 17 + 6 * 17))


def test_empty_table(spark):
    assert found(spark, []).count() == 0
