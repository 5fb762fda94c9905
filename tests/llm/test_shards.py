import zlib
from collections import Counter

import numpy as np

from shoplens.llm import shards


def _read(spark, docs, path, **options):
    shards.write_shards(docs, path, **options)
    return sorted(shards.read_shards(spark, path, docs.schema).collect(), key=lambda r: (r.shard, r.slot))


def test_shards_hold_every_row_once_in_a_new_order(spark, documents, tmp_path):
    texts = ["", None, "word " * 40_000, "é\n", *(f"text {i % 50} " * 9 for i in range(3000))]
    rows = [*enumerate(texts), (5, texts[5]), (None, "without id"), (None, None)]
    docs = documents(rows).withColumnsRenamed({"row": "row no.", "fp": "slot", "source": "shard"})
    found = _read(spark, docs, str(tmp_path / "a"), bucket_bytes=20_000)
    assert Counter((r.document.doc_id, r.document.text) for r in found) == Counter(rows)
    assert {(r.document["row no."], r.document["slot"], r.document["shard"]) for r in found} == {(1, "x", "s")}
    for shard in range(8):
        mine = [r for r in found if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine))) and 300 < len(mine) < 450
        ids = [r.document.doc_id or 0 for r in mine]
        assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.2
    again = _read(spark, docs.repartition(7), str(tmp_path / "b"), bucket_bytes=20_000)
    assert [(r.shard, r.slot, r.document) for r in again] == [(r.shard, r.slot, r.document) for r in found]


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(5000).select("id", shards.shard_of("id", 8).alias("old"), shards.shard_of("id", 9).alias("new")).collect()
    assert all(r.new in (r.old, 8) for r in rows)
    assert 450 < sum(r.new == 8 for r in rows) < 660


def test_query_describes_the_written_documents(spark, documents, tmp_path):
    rows = [(1, "aé"), (2, None), (3, "")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in shards.document_shards(spark, str(tmp_path)).collect()}
    assert {i: (r.size, r.text_crc32) for i, r in found.items()} == {1: (4, zlib.crc32("aé".encode())), 2: (1, 0), 3: (1, 0)}


def test_no_documents(spark, documents, tmp_path):
    assert _read(spark, documents([(1, "a")]).filter("false"), str(tmp_path / "none")) == []
