import collections

from kestrel.llm.ring_sharding import fill_shards, ring_owners, shard_rows


def test_loads_and_slots(spark):
    rows = spark.range(1003).selectExpr("id as doc_id", "id % 7 as size", "cast(null as string) as shard")
    rows = rows.union(spark.range(50).selectExpr("1L", "1L", "null")).union(spark.range(9).selectExpr("null", "null", "null"))
    got = shard_rows(rows).collect()
    assert len(got) == 1062 and {r.doc_id for r in got} == {None, *range(1003)}
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {132, 133} and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(rows.limit(0)).collect() == []


def test_a_new_shard_moves_few_keys():
    counts = {step: 25 for step in range(4096)}
    homes = []
    for shards in (8, 9):
        home = {}
        for part in fill_shards(counts, ring_owners(shards, 64), shards):
            home.update({(part["step"], key): part["shard"] for key in range(part["first"], part["last"])})
        assert len(home) == 4096 * 25
        homes.append(home)
    moved = sum(homes[0][key] != homes[1][key] for key in homes[0])
    assert moved < 0.3 * len(homes[0])  # by remainder, eight ninths would move
