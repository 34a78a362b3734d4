from collections import defaultdict

from reviewlens.llm.exact_dedup import mark_copies

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    found = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep) for i in ids]
    return sorted(found, key=str)


def marked(spark, rows):
    df = mark_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    return sorted(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)


def test_groups_match_brute_force(spark):
    long = "x" * 300
    rows = [(1, "Same"), (2, "same"), (3, "SAME"), (4, "same "), (5, None), (6, ""), (7, long + "a"), (8, long + "b"),
            (9, long + "A"), (10, "É"), (11, "é"), (12, "É"), (13, "emas"), (2, "same"), (None, "same"), (None, "alone")]
    assert marked(spark, rows) == brute_force(rows)


def test_one_group_of_most_rows(spark):
    rows = [(i, "hot text") for i in range(500)] + [(i, f"text {i}") for i in range(500, 700)]
    assert marked(spark, rows) == brute_force(rows)


def test_empty_table_and_clashing_columns(spark):
    assert marked(spark, []) == []
    df = spark.createDataFrame([(1, "a", "old", "x"), (2, "A", "old", "y")], "doc_id long, text string, keep_id string, extra string")
    rows = {r.doc_id: r for r in mark_copies(df).collect()}
    assert rows[1].keep_id == 2 and rows[1].extra == "x" and not rows[1].kept and rows[2].kept
