import random
import re

import numpy as np
import pytest

from reviewlens.llm.components import connected_components
from reviewlens.llm.jaccard_join import folded, parity_sketch, similar_groups


def shingles(text, words):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return sorted((i, len(sets[i]), top(i)) for i, _ in rows)


def corpus(seed):
    """Made-up texts: families of edited copies, a shared passage, exact copies and odd rows."""
    choose = random.Random(seed)
    word = lambda: choose.choice("abcdefghij") + str(int(choose.paretovariate(0.6)) % 5000)
    passage = [word() for _ in range(25)]
    rows = []
    for family in range(14):
        base = [word() for _ in range(choose.choice([4, 30, 90, 200]))]
        if family % 3 == 0:
            base[3:3] = passage
        for _ in range(choose.choice([1, 5, 25])):
            copy = list(base)
            for _ in range(choose.choice([0, 1, 2, 3, 6])):
                copy[choose.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [None, "", "  \n", "one", "One", "one two", "two one", "a\x0bb c", "a b\tC", "É b c", "é b c", "x " * 9000, passage and " ".join(passage)]
    choose.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("seed, words, percent", [(1, 3, 90), (2, 5, 80), (3, 3, 80)])
def test_groups_match_brute_force(spark, seed, words, percent):
    rows = corpus(seed)
    rows.append(rows[5])
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, words, percent)


def test_sketches_differ_by_no_more_than_their_sets():
    choose = np.random.default_rng(4)
    for size, changed in [(1, 1), (60, 3), (400, 40), (5000, 700)]:
        left = choose.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        right = np.concatenate([left[changed:], choose.integers(0, 1 << 63, changed, dtype=np.uint64)])
        for words in (8, len(parity_sketch(left))):
            differing = folded(parity_sketch(left), words) ^ folded(parity_sketch(right), words)
            assert 0 < int(np.bitwise_count(differing.view(np.uint64)).sum()) <= 2 * changed


def test_folding_gives_the_sketch_in_fewer_cells():
    shingles = np.random.default_rng(5).integers(0, 1 << 63, 3000, dtype=np.uint64)
    short = np.bitwise_xor.reduce([folded(parity_sketch(part), 8) for part in np.split(shingles, 10)])
    assert (folded(parity_sketch(shingles), 8) == short).all()


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40, 70)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (9, 8), (8, 9)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 40 for i in range(40, 71)}, **{i: 100 for i in range(100, 130)}, 8: 8, 9: 8}
