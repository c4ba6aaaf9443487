"""Movies that leave the source, employers written in several ways, and loads into tables of an older model."""

import hashlib
from vaultweave.plans import movies
from vaultweave.plans.common import new_vault

h = lambda *values: hashlib.md5("|".join(values).encode()).hexdigest()


def test_movies_appear_disappear_and_return(spark):
    files = spark.sql("SELECT id AS file_id, timestamp_seconds(1704067200 + 50000 * (id DIV 2)) AS delivered_at FROM range(1, 7)")
    held = {1: ["A", "B", "B"], 2: ["B"], 3: [None], 4: ["A"], 5: ["A", "C"], 6: ["B"]}  # file 3 names no movie and deletes none
    rows = [(f, name, False) for f, names in held.items() for name in names] + [(2, "C", True)]
    vault = new_vault(spark, "movie_presence")
    for _ in range(2):
        movies.load_movie_status(vault, spark.createDataFrame(rows, "file_id bigint, name string, malformed boolean"), files)
    found = {(r["hk_rkggl_movie"], r["file_id"], r["META_IS_DELETED"]) for r in vault.read(movies.STATUS_SAT).collect()}
    want = [("A", 1, False), ("A", 2, True), ("A", 4, False), ("A", 6, True), ("B", 1, False), ("B", 4, True), ("B", 6, False), ("C", 5, False), ("C", 6, True)]
    assert found == {(h(name), f, deleted) for name, f, deleted in want} and vault.read(movies.STATUS_SAT).count() == len(want)
