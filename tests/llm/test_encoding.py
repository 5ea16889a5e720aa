"""Both encoders against the tokenizers library on whole texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from caixa.llm.bpe import ForcedBoundaryBpe, decode_documents, encode_documents, round_trip_digests
from caixa.llm.encoding import TextEncoder, tokenizer_file

# Made-up texts with odd white space, scripts, special tokens and long words.
TEXTS = ["", " ", "a", "Hello  world\n\n  next\t line ", "it's THE'LL we'd 'S", "ΟΔΥΣΣΕΥΣ ΣΑΣ İstanbul ǅ",
         "café ́x Å ﬁ", "漢字仮名 한국어 😀👍🏽 a‍b", "x" * 3000, "ab" * 2000 + " tail", "12345 a1b2 ½ ٣",
         "<|endoftext|>", "a <|endoftext|> b", "a  <|endoftext|>  b<|startoftext|>c", "a\x85b \xa0c d\x1ce\x00f",
         "tail   ", "   head", "a \n b", "a\n b", "word , . !?  ...", "\r\n", "e" * 60 + "  " + "é" * 70]


def texts(spark):
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).collect()
    rng = random.Random(3)
    noise = ["".join(rng.choices("aB' \n\té#1.<|>Σ́漢  ", k=60)) for _ in range(300)]
    return TEXTS + noise + [r["text"] for r in rows if r["text"]]


@pytest.mark.parametrize("name, kind", [("word_bpe_49k.json", ForcedBoundaryBpe), ("word_bpe_49k.json", TextEncoder),
                                        ("byte_bpe_50k.json", TextEncoder)])
def test_ids_match_the_library(spark, name, kind):
    source = tokenizer_file(name)
    library, own = Tokenizer.from_str(source), kind(source)
    for text, ids in zip(texts(spark), own.encode(texts(spark))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        if kind is ForcedBoundaryBpe:
            assert own.decode(ids) == library.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def test_documents(spark):
    source = tokenizer_file("word_bpe_49k.json")
    rows = [(1, None, "x"), (2, "", None), (3, "Two words", "x"), (3, "Two words", "x"), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_documents(docs, source)
    ids = sorted((r["doc_id"] or 0, bytes(r["ids"])) for r in encoded.collect())
    assert [x[0] for x in ids] == [0, 1, 2, 3, 3] and ids[1][1] == ids[2][1] == b"" and ids[3] == ids[4]
    text = {r["doc_id"]: r["text"] for r in decode_documents(encoded, source).collect()}
    assert text[3] == "two</w> words</w>"
    for r in round_trip_digests(docs, source).collect():
        assert r["decoded_sha256"] == hashlib.sha256(text[r["doc_id"]].encode()).hexdigest()
    assert round_trip_digests(docs.limit(0), source).count() == 0
