"""Packing: every token once, full windows, and the differencing step itself."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stepwise.llm.packing import Packer, balance, deal_out, pack_documents


def packed(sizes, capacity):
    """Rows of documents whose ids are 0, 1, 2, ... each."""
    packer = Packer(capacity)
    for doc, size in enumerate(sizes):
        packer.add(doc, np.arange(size, dtype="<u4").tobytes())
    packer.finish()
    return packer.rows().to_pylist()


def sequences(rows, capacity):
    """Lengths of the sequences, after checking that offsets have no gaps."""
    found = defaultdict(list)
    for r in rows:
        found[r["sequence_id"]].append((r["offset"], r["length"]))
    lengths = []
    for pieces in found.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
        lengths.append(at)
    return lengths


def padding(lengths, capacity):
    return sum(capacity - n for n in lengths if n & (n - 1)) / max(1, sum(lengths))


@pytest.mark.parametrize("sizes", [
    [random.Random(1).randint(1, 3000) for _ in range(3000)],
    [1] * 5000,
    [1025] * 400,                       # no two fit one window
    [2048] * 7 + [2047, 1],
    [3],
    [],
])
def test_every_token_lies_in_one_full_sequence(sizes):
    rows = packed(sizes, 2048)
    parts = defaultdict(list)
    for r in rows:
        assert r["doc_tokens"] == sizes[r["doc_id"]]
        ids = np.frombuffer(r["ids"], "<u4")
        assert ids.tolist() == list(range(r["start"], r["start"] + r["length"]))
        parts[r["doc_id"]] += ids.tolist()
    assert {d: sorted(p) for d, p in parts.items()} == {d: list(range(n)) for d, n in enumerate(sizes)}
    assert padding(sequences(rows, 2048), 2048) < 0.01


@pytest.mark.parametrize("capacity", [1, 2, 7, 300])
def test_small_capacities(capacity):
    sizes = [5, 1, 900, 3, 77]
    assert sum(sequences(packed(sizes, capacity), capacity)) == sum(sizes)


def test_balance_merges_the_largest_differences():
    # 8 and 7 go apart, then 6, 5 and 4 even them out: the method leaves a difference of 2.
    assert sorted(np.bincount(balance([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4])) == [14, 16]
    sizes = [random.Random(2).randint(1, 500) for _ in range(400)]
    sums = np.bincount(balance(sizes, 20), sizes)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() <= 3


def test_one_window_more_when_the_capacity_is_exceeded():
    assert deal_out([6, 6, 6], 2, 10)[1] == 3
    assert deal_out([5, 5, 5, 5], 2, 10)[1] == 2


def test_pieces_hold_the_ids_of_the_library(odd_documents, no_documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = sorted((-1 if r.doc_id is None else r.doc_id,
                   np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
                  for r in odd_documents.select("doc_id", "text").collect())
    rows = pack_documents(odd_documents, path, end_id=1, capacity=512).collect()
    assert padding(sequences([r.asDict() for r in rows], 512), 512) < 0.02
    docs = defaultdict(list)
    for r in rows:
        docs[-1 if r.doc_id is None else r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
    got = []
    for doc_id, parts in docs.items():
        copies = sum(start == 0 for start, _, _ in parts)      # repeated rows are all packed
        ids = b"".join(ids for _, ids, _ in sorted(parts)[::copies])
        assert len(ids) == 4 * parts[0][2]
        got += [(doc_id, ids)] * copies
    assert sorted(got) == want
    assert pack_documents(no_documents, path, end_id=1).count() == 0
