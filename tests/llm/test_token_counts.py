"""Counts after edits equal those of encoding the edited text from the start."""

import random

from tokenizers import Tokenizer

from caixa.llm.encoding import tokenizer_file
from caixa.llm.token_counts import count_edited


def test_edits(spark):
    source = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    rng = random.Random(2)
    rows, want = [], {}
    for i in range(300):  # made-up texts and edits, many of them at and across boundaries
        alphabet = rng.choice(["ab  \n.é'", "word", " ", "a b", "<|endoftext|> x"])
        text = before = "".join(rng.choices(alphabet, k=rng.choice([0, 5, 300, 3000])))
        edits = []
        for _ in range(rng.randrange(0, 8)):
            at, n = rng.randrange(0, len(text) + 3), rng.choice([0, 1, 2, 700])
            new = "".join(rng.choices(alphabet + " \n", k=rng.choice([0, 1, 2, 40, 900])))
            edits.append((at, n, new))
            text = text[:at] + new + text[at + n:]
        rows.append((i, before, edits, 0))
        want[i] = [len(library.encode(x, add_special_tokens=False).ids) for x in (before, text)] + [len(text)]
    rows += [(300, None, [(0, 0, "new text")], 0), (301, "as is", None, 0), (302, "as is", [None, (0, None, "x")], 0)]
    want |= {300: [0, 2, 8], 301: [2, 2, 5], 302: [2, 2, 5]}
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, edits array<struct<position:int,removed:int,inserted:string>>, n_tokens int")
    for r in count_edited(docs, source).collect():
        assert [r["n_tokens_before"], r["n_tokens"], r["n_chars"]] == want[r["doc_id"]], rows[r["doc_id"]]
    assert count_edited(docs.limit(0), source).count() == 0


def test_a_small_edit_encodes_little(spark):
    docs = spark.createDataFrame([(1, "some words " * 9000, [(50_000, 3, "other")])],
                                 "doc_id long, text string, edits array<struct<position:int,removed:int,inserted:string>>")
    assert count_edited(docs, tokenizer_file("byte_bpe_50k.json")).first()["n_chars_encoded"] < 1000
