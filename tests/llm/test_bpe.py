import base64
import os

import numpy as np
import tiktoken

import corpus_pipeline
from shoplens.llm.bpe import SPLIT_PATTERN, ByteBpe, encode_and_decode, encode_documents, ranks_path

TEXTS = ["", "a" * 400, "\x00́ \n\n  x", "   it's 12345 \t" * 5, " 🙂é" * 20, "supercalifragilistic <|endoftext|>"]


def test_ids_are_the_librarys_and_decode_to_the_text():
    with open(ranks_path(os.environ["TOKENIZER_DIR"]), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(ranks_path())
    ids = bpe.encode(TEXTS)
    assert [i.tolist() for i in ids] == [library.encode_ordinary(t) for t in TEXTS]
    assert bpe.decode(ids) == [t.encode() for t in TEXTS]


def test_odd_rows(documents):
    docs = documents([(1, None), (None, "hi there"), (2, "same"), (2, "same")])
    assert {(r.doc_id, len(r.ids)) for r in encode_documents(docs).collect()} == {(1, 0), (None, 2), (2, 1)}
    assert encode_and_decode(docs).count() == 4 and encode_and_decode(documents([])).count() == 0


def test_the_pipeline_ends_with_ids_that_decode_to_the_texts(spark, documents):
    rows = list(enumerate(TEXTS)) + [(None, None)]
    found = {r.doc_id: r for r in corpus_pipeline.tokens(spark, documents(rows), "").collect()}
    bpe = ByteBpe(ranks_path())
    assert len(found) == len(rows) and all(r.restored and r.n_tokens == len(r.ids) for r in found.values())
    assert [bpe.decode([np.array(found[i].ids, dtype=np.int32)])[0] for i, _ in rows] == [(t or "").encode() for _, t in rows]
