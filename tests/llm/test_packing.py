"""Packed sequences against the tokenizer run on whole texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from llm_tables import documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grist.llm.packing import StretchEncoder, pack_documents, packed_digests_from, read_tokenizer, write_buckets


@pytest.fixture(scope="module")
def plain():
    """The ids of a whole text, straight from the tokenizer, with the end id."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, texts, plain, longest):
    by_doc = {}
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= longest and r.offset == 0
        by_doc.setdefault(r.doc_id, []).append(r)
    assert len({r.sequence_id for r in rows}) == len(rows)
    lengths = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert lengths == sorted(lengths)
    assert set(by_doc) == set(texts)
    for i, text in texts.items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        want = plain(text)
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert {r.doc_tokens for r in pieces} == {len(want)}
        # no piece could be merged with its neighbour: that is the binary decomposition
        assert all(a.length > b.length or a.length == longest for a, b in zip(pieces, pieces[1:]))


def test_pieces_hold_all_ids_once(spark, words, plain):
    rng = random.Random(4)
    # made-up text with marks, digits, contractions and white space of every kind, next to each other
    bits = [*words(20), " ", "  ", "\n", "\t", "\r\n", "\xa0", " ", "　", "\x85", "\x1f", "\x0b", "'s", "'ll", "don't", ".", ",", "(", "42", "é", "à",
            "日本語", "🎉", "é", "<|endoftext|>", "\x00", "’s", "_", "½"]
    texts = {i: "".join(rng.choice(bits) for _ in range(rng.randint(1, 60))) for i in range(1500)}
    texts |= {2000: None, 2001: "", 2002: " ", 2003: " ".join(words(4000)), 2004: "x" * 5000, 2005: "\n" * 700, 2006: texts[0]}
    for longest in (2048, 64):
        table = documents(spark, texts).withColumn("ids", F.lit("x")).repartition(3)
        check(pack_documents(table, read_tokenizer(), longest).collect(), texts, plain, longest)


def test_buckets_and_empty_table(spark, words, tmp_path):
    packed = pack_documents(documents(spark, [" ".join(words(90))]), read_tokenizer())
    write_buckets(packed, str(tmp_path / "packed"))
    assert spark.read.parquet(str(tmp_path / "packed")).count() == packed.count()
    assert pack_documents(documents(spark, []), read_tokenizer()).count() == 0
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), read_tokenizer(), longest=1000)


def test_checksums_of_all_documents(spark, tables_tiny, plain):
    import zlib
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_tiny}/documents.parquet").select("doc_id", "text").collect()}
    for r in packed_digests_from(spark, tables_tiny).collect():
        ids = plain(texts[r.doc_id])[r.start:r.start + r.length] if r.start % 4096 == 0 else None
        assert ids is None or zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32


def test_new_stretches_of_a_block_are_encoded_together(plain):
    """One call for all new stretches of a block, and none for those seen before."""
    encoder, calls = StretchEncoder(read_tokenizer(), 1), []

    class Counted:
        def __getattr__(self, name, tokenizer=encoder.tokenizer):
            return lambda *args, **options: calls.append(name) or getattr(tokenizer, name)(*args, **options)

    encoder.tokenizer = Counted()
    texts = ["one two, three", "", "two (three) é one", "x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    for _ in range(2):
        ids, tokens = encoder.encode(data, offsets)
        assert ids.tolist() == [i for t in texts for i in plain(t)]
        assert tokens.tolist() == [len(plain(t)) for t in texts]
    assert len(calls) == 1
