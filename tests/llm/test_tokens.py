"""Encoding, decoding and token files against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stepwise.llm import token_files as TF
from stepwise.llm import words as W
from stepwise.llm.bpe import BytePairCodec, encode_and_decode
from stepwise.session import work_path


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def as_bytes(library, text):
    return np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_codec_equals_the_library_on_random_text(path, library):
    draw = random.Random(3)
    signs = list("aabcehint  '.,<|>1̸́\xa0éΣß\x1c\t\n\U0001F600İ世_~") + ["<|endoftext|>", "'s", "'ll", "'RE"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 80))) for _ in range(3000)] + ["ab" * 5000, "a" * 5000]
    with open(path, encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    for text, ids in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        assert ids == as_bytes(library, text), text[:80]
        assert codec.decode(ids) == library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_every_document_is_encoded_and_decoded(odd_documents, no_documents, path, library):
    texts = {r.doc_id: r.text for r in odd_documents.select("doc_id", "text").collect()}
    rows = encode_and_decode(odd_documents, path).collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert bytes(r.ids) == as_bytes(library, texts[r.doc_id]) and r.n_tokens == len(r.ids) // 4
        assert r.decoded == library.decode(np.frombuffer(r.ids, "<u4").tolist(), skip_special_tokens=False)
    assert encode_and_decode(no_documents, path).count() == 0


def test_token_files_round_trip(spark, odd_documents, no_documents, path, library):
    texts = {r.doc_id: r.text for r in odd_documents.select("doc_id", "text").collect()}
    manifest = TF.write_token_files(odd_documents, path, work_path(spark, "test_files", unique=True), 1, partitions=4)
    rows = sorted(TF.read_token_files(spark, manifest).collect(), key=lambda r: r.start)
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order) and len(rows) == odd_documents.count()
    start = 0
    for r in rows:
        assert bytes(r.ids) == as_bytes(library, texts[r.doc_id]) + b"\1\0\0\0"
        assert r.start == start
        start += r.n_tokens
    some = TF.read_token_files(spark, manifest, lambda ids: np.flatnonzero(ids % 100 == 3)).collect()
    assert {r.doc_id for r in some} == {3, 103, 203, 303, 403}
    empty = TF.write_token_files(no_documents, path, work_path(spark, "test_files", unique=True), 1)
    assert TF.read_token_files(spark, empty).count() == 0


def test_reader_touches_only_the_frames_asked_for_and_finds_damage(tmp_path):
    file = tmp_path / "a.zst"
    with open(file, "wb") as sink:
        writer = TF.TokenFileWriter(sink)
        for i in range(3):
            writer.add(i, *writer.frame(bytes(range(40)) * (i + 1)))
        writer.finish()
    data = bytearray(file.read_bytes())
    data[12] ^= 255                      # damages the first frame on purpose
    file.write_bytes(data)
    reader = TF.TokenFileReader(TF.fs.LocalFileSystem().open_input_file(str(file)))
    assert reader.read(2) == bytes(range(40)) * 3
    with pytest.raises(ValueError, match="document 0"):
        reader.read(0)


def test_word_memory_is_bounded_and_keeps_recent_words(monkeypatch):
    monkeypatch.setattr(W, "MAX_ENTRIES", 100)
    asked = []

    def compute(keys):
        asked.extend(keys)
        return [key.encode() for key in keys]

    memory = W.Recent(compute)
    for i in range(200):
        keys = ["often", f"once{i}", "x" * 1000 + str(i)]         # long words aren't kept
        assert memory.look_up(keys) == [key.encode() for key in keys]
        assert len(memory) <= 110
    assert asked.count("often") == 1
