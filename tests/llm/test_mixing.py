import re
from collections import Counter

import pytest

from rollbook.llm import queries
from rollbook.llm.mixing import Quotas, interleave_sources, compute_temperature_quotas
from rollbook.runtime import create_small_df
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, assert_same, data_folder, get_physical_plan


def create_corpus_df(spark, source_sizes):
    """Create a corpus with the given row count per source, mostly null texts and duplicate rows."""
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    texts = {2: "", 5: "x" * 90_000}
    rows = [(n // 2 or None, texts.get(n), source) for n, source in enumerate(sources)]
    return create_small_df(spark, rows, "doc_id bigint, text string, source string")


def earliest_deadline_first(quotas, num_slots):
    """Yield each slot's (source group, block), simulating every slot without using periodicity."""
    period = sum(quotas.values())
    scheduled = Counter()
    for slot in range(num_slots):
        released = [
            group
            for group in quotas
            if scheduled[group] * period // quotas[group] <= slot
        ]
        group = min(
            released,
            key=lambda group: -(-(scheduled[group] + 1) * period // quotas[group]),
        )
        yield group, scheduled[group]
        scheduled[group] += 1


def assert_fair(rows, get_group=lambda row: row.source):
    """Assert that the mix has no gaps and each source group stays under one block from its share."""
    group_by_slot = {row.slot: get_group(row) for row in rows if row.in_mix}
    weights = {get_group(row): row.weight for row in rows}
    scheduled = Counter()
    assert group_by_slot and sorted(group_by_slot) == list(range(len(group_by_slot)))
    for slot in sorted(group_by_slot):
        scheduled[group_by_slot[slot]] += 1
        assert all(
            abs(scheduled[group] - weight * (slot + 1)) < 1
            for group, weight in weights.items()
        )
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.slot is not None
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_schedule_matches_simulation(spark, like_a_cluster, block_size):
    docs = with_clashing_columns(
        create_corpus_df(spark, {"hot": 900, "b": 203, "c": 120, "d": 50, None: 41})
    )
    quotas = Quotas({"hot": 7, "absent": 5, "b": 4, "c": 1}, others=2)
    rows = interleave_sources(docs, quotas, block_size).collect()

    def get_group(row):
        return row.source if row.source in quotas.named else "others"

    simulated = list(
        earliest_deadline_first({"others": 2, "hot": 7, "b": 4, "c": 1}, 2000)
    )
    assert all(simulated[row.slot] == (get_group(row), row.block) for row in rows)
    rows_per_slot = Counter(row.slot for row in rows)
    first_incomplete_slot = next(
        slot for slot in range(2000) if rows_per_slot[slot] < block_size
    )
    assert len(rows) == 1314 and max(rows_per_slot.values()) == block_size
    assert all(row.in_mix == (row.slot < first_incomplete_slot) for row in rows)
    assert_fair(rows, get_group)


def test_schedule_is_independent_of_partitioning(spark, configure):
    docs = create_corpus_df(spark, {"a": 300, "b": 100, "unwanted": 5})
    quotas = Quotas({"a": 1, "b": 1})
    expected = interleave_sources(docs, quotas).toArrow()
    configure("spark.sql.shuffle.partitions", 33)
    actual = interleave_sources(docs.repartition(5), quotas)
    assert_same(actual, expected)
    assert_rows(
        actual.where("in_mix").groupBy("source").count(), [("a", 101), ("b", 100)]
    )
    assert_rows(
        actual.where("slot IS NULL").select("source", "weight"), [("unwanted", 0.0)] * 5
    )


def test_temperature_quotas_use_square_root_weights_capped_for_small_sources(spark):
    docs = create_corpus_df(spark, {"a": 400, "b": 100})
    assert_rows(compute_temperature_quotas(docs, period=30), [("a", 20), ("b", 10)])
    docs = create_corpus_df(spark, {"a": 900, "b": 90, "c": 8, "d": 1, None: 1})
    quotas = compute_temperature_quotas(docs)
    assert_rows(quotas, [("a", 4000), ("b", 900), ("c", 80), ("d", 10), (None, 10)])
    assert 490 <= interleave_sources(docs, quotas).where("in_mix").count() <= 520


def test_keeps_all_rows_from_many_equal_sized_sources(spark):
    docs = create_corpus_df(spark, {f"s{n}": 6 for n in range(1000)})
    rows = interleave_sources(docs, compute_temperature_quotas(docs)).collect()
    assert sum(row.in_mix for row in rows) == 6000
    assert {row.weight for row in rows} == {1 / 1000}
    assert_fair(rows)


def test_small_sources_get_own_slots_under_skew(spark, like_a_cluster):
    source_sizes = {None: 1, "": 2, "hot": 11_000} | {
        f"s{n:02}": 1 + n**3 // 200 for n in range(40)
    }
    docs = create_corpus_df(spark, source_sizes)
    quotas = compute_temperature_quotas(docs)
    rows = interleave_sources(docs, quotas).collect()
    quota_by_source = dict(quotas.collect())
    num_slots = max(row.slot for row in rows) + 1
    simulated = list(
        earliest_deadline_first(
            {name: quota_by_source[name] for name in source_sizes}, num_slots
        )
    )
    assert Counter(row.source for row in rows) == source_sizes
    assert all(simulated[row.slot] == (row.source, row.block) for row in rows)
    assert {row.source for row in rows if row.in_mix} == set(source_sizes)
    assert_fair(rows)


def test_report_is_fair_and_uses_no_python_udfs(spark):
    report = queries.source_schedule(spark, data_folder("sf0.01"))
    assert_fair(report.collect())
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report))


def test_handles_empty_input(spark):
    docs = create_corpus_df(spark, {})
    assert_rows(interleave_sources(docs, compute_temperature_quotas(docs)), [])
