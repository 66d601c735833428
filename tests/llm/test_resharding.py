import random
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import plans, resharding
from postflow.llm.flow import FlowNetwork, plan_min_cost_transfers
from postflow.llm.resharding import Shards
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_table_rows
from tests.samples import write_rows


def get_shard_sizes(assignments):
    """Return the total bytes per shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, size in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 50), max_size=9),
    st.lists(st.integers(0, 90), min_size=1, max_size=9),
)
def test_transfers_respect_capacities_and_minimize_bytes_moved(sizes, capacities):
    if sum(sizes) > sum(capacities):
        with pytest.raises(ValueError, match="must hold"):
            plan_min_cost_transfers(dict(enumerate(sizes)), capacities)
        return
    sent = Counter()
    received = Counter()
    unmoved_bytes = 0
    for source, target, n_bytes in plan_min_cost_transfers(
        dict(enumerate(sizes)), capacities
    ):
        sent[source] += n_bytes
        received[target] += n_bytes
        unmoved_bytes += n_bytes * (source == target)
    assert sent == Counter(dict(enumerate(sizes))) and received <= Counter(
        dict(enumerate(capacities))
    )
    assert unmoved_bytes == sum(map(min, sizes, capacities))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=16, max_size=16))
def test_flow_network_finds_min_cost_assignment(costs):
    network = FlowNetwork()
    arcs = [
        network.connect(i // 4, f"to {i % 4}", 1, cost) for i, cost in enumerate(costs)
    ]
    for node in range(4):
        network.connect("source", node, 1, 0)
        network.connect(f"to {node}", "sink", 1, 0)
    network.send_all("source", "sink")
    min_cost = min(
        sum(costs[4 * a + b] for a, b in enumerate(assignment))
        for assignment in permutations(range(4))
    )
    assert (
        sum(arc.flow for arc in arcs),
        sum(arc.flow * arc.cost for arc in arcs),
    ) == (4, min_cost)


def test_reshard_rewrites_only_files_with_moved_rows(spark, tmp_path, monkeypatch):
    def get_shard_by_doc_id(shards):
        return dict(collect_rows(shards.read().select("doc_id", "shard")))

    monkeypatch.setattr(resharding, "ROWS_PER_RUN", 7)
    rng = random.Random(0)
    rows = [(doc_id, "é" * rng.randrange(20)) for doc_id in range(300)]
    for part in range(3):
        write_rows(tmp_path / "old shards", rows[part::3], "doc_id bigint, text string")
    old_shards = Shards.of_files(spark, f"{tmp_path}/old shards")
    old_sizes = old_shards.sizes()
    capacities = [old_sizes[0], old_sizes[1] + 500, old_sizes[2] - 1500, 1000]
    old_shards.reshard(capacities, f"{tmp_path}/grown").save(
        f"{tmp_path}/manifest.json"
    )
    new_shards = Shards.load(spark, f"{tmp_path}/manifest.json")

    assert [file in new_shards.files for file in old_shards.files] == [
        True,
        True,
        False,
    ]
    assert collect_rows(new_shards.read().select("doc_id", "text")) == rows
    new_sizes = get_shard_sizes(
        collect_rows(new_shards.read().select("shard", "slot", resharding.row_size()))
    )
    assert new_sizes == new_shards.sizes() and all(
        abs(new_sizes[i] - capacities[i]) <= 46 for i in range(4)
    )
    before = get_shard_by_doc_id(old_shards)
    after = get_shard_by_doc_id(new_shards)
    assert {
        (before[doc_id], after[doc_id])
        for doc_id in before
        if before[doc_id] != after[doc_id]
    } == {(2, 1), (2, 3)}

    assert new_shards.reshard([10**6] * 4, f"{tmp_path}/unused") is new_shards
    merged_shards = new_shards.reshard(
        new_shards.equal_capacities(2), f"{tmp_path}/shrunk"
    )
    assert all(
        shard == after[doc_id]
        for doc_id, shard in get_shard_by_doc_id(merged_shards).items()
        if after[doc_id] < 2
    )
    assert (
        len(get_shard_by_doc_id(merged_shards)) == 300
        and abs(merged_shards.sizes()[0] - merged_shards.sizes()[1]) <= 47
    )


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS * 2, "long " * 400_000], []], ids=["odd", "empty"]
)
def test_reshard_preserves_all_rows_and_columns(spark, tmp_path, texts):
    conflicting_cols = "shard", "slot", "entry", "uri", "_metadata", "with.dot"
    documents_df = create_documents_df(
        spark, ((None, text) for text in texts), *conflicting_cols
    )
    documents_df.write.parquet(f"{tmp_path}/old")
    old_shards = Shards.of_files(spark, f"{tmp_path}/old")
    result_df = old_shards.reshard(
        old_shards.equal_capacities(24), f"{tmp_path}/new"
    ).read()
    assert collect_rows(result_df.drop("shard", "slot")) == collect_rows(
        documents_df.drop("shard", "slot")
    )
    assert get_shard_sizes(
        collect_rows(result_df.selectExpr("shard", "slot", "1"))
    ).keys() <= set(range(24))


def test_plan_produces_24_balanced_shards(spark, sample_dir):
    documents = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    rows = collect_rows(plans.balanced_shards(spark, sample_dir))
    expected = [
        (doc_id, len(text) + 8, crc32(text), "bytes", None)
        for doc_id, text in documents
    ]
    assert_same_rows([(*row[:4], row[6]) for row in rows], expected)
    shard_sizes = get_shard_sizes((*row[4:6], row[1]) for row in rows)
    assert len(shard_sizes) == 24
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        row[1] for row in rows
    )
