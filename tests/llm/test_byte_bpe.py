"""Token ids against a public encoder with the same ranks, and exact round trips."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from llm_tables import documents

from grist.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_documents, read_ranks, token_digests


@pytest.fixture(scope="module")
def codec():
    return ByteBpe(read_ranks())


@pytest.fixture(scope="module")
def public(codec):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.rank, special_tokens={})


def texts():
    rng = random.Random(1)
    fixed = ["", " ", "\n", "a", "aaaa" * 700, "ab" * 500, "don't we'll  x\n\n y", "日本語 é\x00 <|endoftext|>", " a b\n c", "a\nb \nc\n",
             "a\x1cb\x1c\x1c c\x85d　 e​ f  g\t h\n\ni \n j", "a\tb c²½ Ⅷ一_x's\n's 's", "x" * 65 + " " + "y" * 64, "word. other, (this) 12,5"]
    return fixed + ["".join(rng.choice("etaoin sh\né1.,'🙂\t") for _ in range(rng.randint(1, 400))) for _ in range(300)]


def test_ids_equal_a_public_encoder(codec, public):
    for text, packed in zip(texts(), codec.encode_packed(texts())):
        assert np.frombuffer(packed, "<u4").tolist() == public.encode_ordinary(text), text
        assert codec.decode(packed) == text.encode()


def test_result_rows(spark, public):
    some = [None, *texts()[:30]]
    df = documents(spark, some).withColumnRenamed("lang", "n_tokens")
    for row in token_digests(df, read_ranks()).collect():
        text = some[row.doc_id] or ""
        ids = np.array(public.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    rows = {r.doc_id: r.token_ids for r in encode_documents(documents(spark, some), read_ranks()).collect()}
    assert rows == {i: public.encode_ordinary(t or "") for i, t in enumerate(some)}
    assert token_digests(documents(spark, []), read_ranks()).count() == 0


def test_few_pieces_are_merged_at_once(monkeypatch, public):
    codec, rows = ByteBpe(read_ranks()), []
    merge = codec._merge_rows
    monkeypatch.setattr(codec, "_merge_rows", lambda pieces: rows.append(len(pieces)) or merge(pieces))
    text = " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}q" for i in range(9000))
    assert codec.encode(text) == public.encode_ordinary(text)
    assert sum(rows) >= 9000 and max(rows) <= 2000
