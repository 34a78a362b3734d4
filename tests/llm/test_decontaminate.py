import random

from hypothesis import given
from hypothesis import strategies as st

from reviewlens.llm.decontaminate import ItemMatcher, benchmark_matches, best_distance, normalised

WORDS = st.text("ab ", max_size=12)


def plain_distance(pattern, text):
    """The edit distance to the nearest part of the text, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


@given(WORDS.filter(len), WORDS)
def test_distance_matches_the_table(pattern, text):
    assert best_distance(pattern, text) == plain_distance(pattern, text)


@given(st.lists(WORDS, max_size=4), st.text("ab ", max_size=40))
def test_no_item_within_its_budget_is_missed(items, text):
    items = [(i, normalised(t)) for i, t in enumerate(items)]
    found = {m["item_id"]: m["edits"] for m in ItemMatcher(items, 0.25).find(normalised(text))}
    expected = {i: plain_distance(t, normalised(text)) for i, t in items if t}
    assert found.keys() == {i for i, d in expected.items() if d <= int(len(items[i][1]) * 0.25)}
    assert all(found[i] >= expected[i] for i in found)


def test_blocks_of_items_and_odd_rows(spark):
    item = "which of the seven bridges was built last and by whom"
    benchmark = spark.createDataFrame([(1, item), (2, "a wholly different question"), (3, None), (4, ""), (None, "x"), (1, item)], "item_id long, text string")
    texts = [f"Intro. {item.upper()} end", item.replace("seven", "sevn").replace(" ", "\n "), "nothing", None, "", "long " * 50_000 + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (1, 1_000_000):
        found = benchmark_matches(docs, benchmark, block_chars=block).collect()
        assert sorted(map(tuple, found)) == [(0, 1, 0), (1, 1, 1), (5, 1, 0)]
    assert benchmark_matches(docs.where("false"), benchmark).collect() == []
    assert benchmark_matches(docs, benchmark.where("false")).collect() == []


def test_leaks_found_are_the_same_for_any_number_of_blocks(spark):
    choose = random.Random(2)
    words = "when did the old bridge over northern river fall into cold water again".split()
    items = [(i, " ".join(choose.choices(words, k=12))) for i in range(40)]
    docs = spark.createDataFrame([(i, " ".join([*choose.choices(words, k=30), choose.choice(items)[1]])) for i in range(60)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, many = (sorted(map(tuple, benchmark_matches(docs, benchmark, block_chars=n).collect())) for n in (10**6, 500))
    assert one == many and len({i for i, _, _ in one}) == 60
