import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_pieces(tokens, window):
    document, start, length, sequence, offset = packing.pack(np.array(tokens), window)
    seen = [np.zeros(t, int) for t in tokens]
    totals = {}
    for d, s, n, q, o in zip(*(x.tolist() for x in (document, start, length, sequence, offset))):
        seen[d][s:s + n] += 1
        assert n > 0 and o == totals.get(q, 0)
        totals[q] = o + n
    assert all((x == 1).all() for x in seen)
    assert sorted(totals) == list(range(len(totals)))
    short = [n for n in totals.values() if n != window]
    assert all(n < window and n & (n - 1) == 0 for n in short) and len(short) == len(set(short))
    return document


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 700), min_size=1, max_size=60), st.sampled_from([128, 129, 200, 256, 300]))
def test_every_token_is_in_one_full_sequence(tokens, window):
    check_pieces(tokens, window)


def test_most_documents_stay_whole():
    tokens = np.maximum(1, np.random.default_rng(2).lognormal(6, 1, 5000).astype(int))
    pieces = np.bincount(check_pieces(tokens.tolist(), 2048), minlength=len(tokens))
    assert np.mean(pieces > -(-tokens // 2048)) < 0.05


def test_least_squares_with_only_positive_counts():
    a = np.array([[1.0, 0, 2], [0, 1, 1], [1, 1, 0]])
    assert packing.non_negative_least_squares(a, a @ [3, 0, 2]) == pytest.approx([3, 0, 2])
    x = packing.non_negative_least_squares(a, np.array([-1.0, 4, 0]))
    assert (x >= 0).all()
    # At the best point no count can change for the better: the gradient is 0 where it is positive, and points down elsewhere.
    slope = a.T @ (np.array([-1.0, 4, 0]) - a @ x)
    assert slope[x > 0] == pytest.approx(0, abs=1e-6) and (slope <= 1e-6).all()


def test_sequences_hold_the_documents(spark, monkeypatch):
    choose = random.Random(5)
    words = ["the", "Été", "it's", "x1", "\n\n", "日本", "<|endoftext|>"]
    rows = [(i, " ".join(choose.choices(words, k=choose.choice([0, 3, 40, 900])))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "long " * 9000), (None, "no id"), (7, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("'x' as ids", "*").repartition(3)
    monkeypatch.setattr(packing, "GROUP_TOKENS", 20_000)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sequences = packing.pack_documents(docs, 256).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    parts = {}
    for s in sequences:
        ids = np.frombuffer(s.ids, "<u4")
        assert len(ids) == sum(p.length for p in s.pieces) and (len(ids) == 256 or len(ids) & (len(ids) - 1) == 0)
        for p in s.pieces:
            parts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, ids[p.offset:p.offset + p.length].tolist()))
    found = sorted((str(i), [x for _, ids in sorted(pieces) for x in ids]) for (i, _), pieces in parts.items())
    assert found == sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)


def test_no_rows(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
