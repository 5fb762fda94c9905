import zlib

import numpy as np
from tokenizers import Tokenizer

from shoplens.llm.repair import compress
from shoplens.llm.token_counts import commit_batch, count_tokens, totals
from shoplens.llm.token_files import WordEncoder, read_token_shards, tokenizer_path, write_token_shards
from shoplens.session import new_folder


def test_any_range_is_decoded():
    draw = np.random.default_rng(0)
    for n in (0, 1, 2, 50, 5_000):
        for base, most in ((49_408, 3), (60_000, 40), (49_408, 49_408)):
            ids = draw.integers(0, most, n)
            grammar = compress(ids, base)
            assert (grammar.decode() == ids).all() and (grammar.decode(n // 3, n // 3 + 17) == ids[n // 3:n // 3 + 17]).all()


def test_words_learnt_in_groups_equal_the_library():
    encoder = WordEncoder(tokenizer_path())
    draw = np.random.default_rng(6)
    letters = list("abcIİıßſŉéª½²ǅ'’.,;:!?()*$ \t\n\x85\xa0\x1c0129Σσя中ひ\u0301\u0307#&-…\x01")
    texts = ["TARİHİ: 1923", *("".join(draw.choice(letters, n)) for n in draw.integers(0, 40, 4000))]
    wanted = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode([t.encode() for t in texts])] == [x.ids for x in wanted]


def test_documents_are_read_back_in_order(spark, documents):
    rows = [(9, "It's 1234 Words, w0rds!"), (None, "first"), (2, None), (4, "İstanbul ΣΑΣ é́ \x01 a\x01b"),
            (2, "again"), (3, "…! word… <|endoftext|>")]
    path = new_folder(spark, "tokens-test")
    write_token_shards(documents(rows), path, shard_tokens=8)
    found = sorted(map(tuple, read_token_shards(spark, path).collect()), key=lambda r: r[1])
    library, start = Tokenizer.from_file(tokenizer_path()), 0
    library.encode_special_tokens = True
    for (doc_id, text), got in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), found, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_totals_follow_the_changes_once(spark, documents):
    store = new_folder(spark, "totals-test")
    docs = documents([(1, "one two"), (2, "three"), (3, None)])
    assert totals(spark, store).count() == 0
    assert commit_batch(count_tokens(docs, "insert"), store, "a")
    assert not commit_batch(count_tokens(docs, "insert"), store, "a")
    assert [(r.n_docs, r.n_tokens) for r in totals(spark, store).collect()] == [(3, 3)]
    changed = count_tokens(documents([(1, "one two")]), "recount_from").union(count_tokens(documents([(1, "one")]), "recount_to"))
    assert commit_batch(changed, store, "b") and commit_batch(count_tokens(documents([(2, "three")]), "delete"), store, "c")
    assert [(r.n_docs, r.n_tokens) for r in totals(spark, store).collect()] == [(2, 1)]
