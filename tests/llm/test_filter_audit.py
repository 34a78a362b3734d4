import random
import re
from collections import Counter
from itertools import permutations

from reviewlens.llm import filter_audit
from reviewlens.llm.filter_audit import audit_filters


def failed_filters(rows):
    """Per row the names of the filters that it fails, each judged in plain Python."""
    result = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        if len(words) < 100:
            fails.add("A")
        if 100 * len(set(words)) < 80 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows):
            fails.add("E")
        result.append(fails)
    return result


def brute_force(rows, labels):
    """Every order walked row by row."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    fails, result, totals = failed_filters(rows), {}, Counter()
    for part in {lang or "" for *_, lang in rows}:
        own = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                totals[part, name] += len(gone)
                result[part, order, step] = (
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i in gone), sum(i in toxic for i in gone))
    return sorted((*key, *values, totals[key[0], key[1][key[2] - 1]]) for key, values in result.items())


def test_matches_every_order_walked(spark):
    choose = random.Random(4)
    def text():
        words = [choose.choice("abcdefghijkl") + str(choose.randrange(choose.choice([3, 900]))) for _ in range(choose.choice([0, 20, 99, 100, 160]))]
        out = choose.choice([" ", "\n", " \t", "\x0b"]).join(words)
        return choose.choice([out, out, out.upper(), out + "&", " " + out + " É ß日"])
    texts = [text() for _ in range(60)]
    rows = [(i, choose.choice(texts), choose.choice(["en", "en", "de", None, ""])) for i in range(150)]
    rows += [(500, None, "en"), (501, "", "en"), (None, texts[0], "en"), (3, texts[1], "fr"), (502, "word " * 5000, "fr")] * 2
    labels = [(i, choose.choice([0, 1, None]), choose.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("7 as row", "'x' as part", "*").repartition(4)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns[:3] == ["part", "filter_order", "step"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, labels)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def test_lists_of_failing_rows_are_never_broadcast(spark, monkeypatch):
    plans, stored = [], filter_audit.stored
    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)
    monkeypatch.setattr(filter_audit, "stored", noted)
    docs = spark.createDataFrame([(i, f"text {i % 7}", "en") for i in range(50)], "doc_id long, text string, lang string")
    audit_filters(docs, spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"))
    joins = [line for plan in plans for line in plan.splitlines() if re.search(r"Join .*(row|digest|doc_id)#", line)]
    assert len(joins) >= 8 and all("SortMergeJoin" in line for line in joins)
