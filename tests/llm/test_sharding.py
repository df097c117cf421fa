"""Shards against a walk over all documents in order."""

import pytest

from tianguis.llm import sharding

SCHEMA = "doc_id long, text string, part int, shard string"


def expected(rows, shards):
    """``doc_id, size, shard, slot`` by adding up sizes from the first document on."""
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    sizes = [len((text or "").encode()) + 16 for _, text in ordered]
    out, before, slots = [], 0, dict.fromkeys(range(shards), 0)
    for (doc_id, _), size in zip(ordered, sizes, strict=True):
        shard = min(int((before + size / 2) * shards / sum(sizes)), shards - 1)
        out.append((doc_id, size, shard, slots[shard]))
        slots[shard] += 1
        before += size
    return out


@pytest.mark.parametrize("rows", [
    [(i * 7 % 1_000, "ñ" * (i % 90)) for i in range(1_000)],
    [(1, "a" * 10_000), (2, "b"), (3, None), (4, ""), (None, "c")],
    [(1, "only one")],
], ids=["many", "one document larger than a shard", "fewer documents than shards"])
def test_shards_match_a_walk_in_order(spark, rows):
    frame = spark.createDataFrame([(*r, 1, "old") for r in rows], SCHEMA).repartition(5)
    got = sharding.shard_documents(frame, 7)
    assert got.columns == ["doc_id", "text", "part", "size", "shard", "slot"]
    assert {(r.doc_id, r.size, r.shard, r.slot) for r in got.collect()} == set(expected(rows, 7))


def test_rows_that_repeat_an_id_are_spread(spark):
    got = sharding.shard_documents(spark.createDataFrame([(1, "same text", 1, "")] * 400, SCHEMA), 4).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(4) for k in range(100)]


def test_written_shards_hold_every_document(spark, scratch_dir):
    rows = [(i, f"text {i}", 1, "") for i in range(60)]
    sharding.write_shards(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/shards", 3)
    read = spark.read.parquet(f"{scratch_dir}/shards")
    assert {(r.doc_id, r.text) for r in read.collect()} == {r[:2] for r in rows}
    assert read.select("shard").distinct().count() == 3
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
