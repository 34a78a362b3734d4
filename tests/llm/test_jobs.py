"""The corpus jobs on whole sample tables: their digests and flags against plain Python."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import jobs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, sample):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def tokens(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_exact_copies(spark, sample, texts):
    found = {r.doc_id: r for r in jobs.exact_copies(spark, sample).collect()}
    same = {}
    for i, text in texts.items():
        same.setdefault(text.translate(LOWER), []).append(i)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        group, r = same[text.translate(LOWER)], found[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), i == max(group))
        assert r.text_sha256 == hashlib.sha256(text.translate(LOWER).encode()).hexdigest()


def test_token_offsets(spark, sample, tokens):
    place = 0
    for r in sorted(jobs.token_offsets(spark, sample).collect(), key=lambda r: r.doc_id):
        ids = [*tokens[r.doc_id], 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (place, len(ids), crc(ids))
        place += len(ids)
    assert place == sum(map(len, tokens.values())) + len(tokens)


def test_packed_pieces(spark, sample, tokens):
    taken, filled = dict.fromkeys(tokens, 0), {}
    for r in sorted(jobs.packed_pieces(spark, sample).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = [*tokens[r.doc_id], 1]
        assert (r.start, r.doc_tokens, r.ids_crc32) == (taken[r.doc_id], len(ids), crc(ids[r.start:r.start + r.length]))
        taken[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert taken == {i: len(ids) + 1 for i, ids in tokens.items()}
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048 and bin(ends[-1]).count("1") == 1


def test_repeated_passages(spark, sample, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 50] = True
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if data else 0
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in jobs.repeated_passages(spark, sample).collect()}
    assert found == expected


def test_document_quality(spark, sample, texts):
    rows = jobs.document_quality(spark, sample).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
