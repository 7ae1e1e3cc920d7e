import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.llm.mixing import interleave_sources, compute_temperature_quotas
from rollbook.llm.queries import documents
from rollbook.runtime import materialize, create_small_df
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, data_folder

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def compute_outputs(spark, rows):
    docs = with_clashing_columns(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    return stage_outputs


def test_every_stage_takes_effect(spark):
    rng = random.Random(0)
    texts = {n: generate_text(rng, 90) for n in range(40)}
    passage = generate_text(rng, 55)
    texts |= {n: f"{texts[n]}\nAll rights reserved" for n in range(4, 9)}
    texts |= {
        2: f"{texts[2]} [{passage}]",
        3: f"({passage}) {texts[3]}",
        9: generate_text(rng, 20_000),
    }
    texts |= {
        40: texts[0],
        41: apply_random_edits(rng, texts[1], 1),
        42: "too short",
        43: None,
        44: "",
    }
    texts |= {45: passage, None: generate_text(rng, 60)}
    rows = [
        (n, texts[n], None, None if n in range(30, 40) else "big", None) for n in texts
    ]
    filtered, doc_deduplicated, passage_deduplicated, mixed, packed = compute_outputs(
        spark, [*rows, rows[10]]
    )

    def get_sorted_ids(stage_rows):
        return sorted(-1 if row.doc_id is None else row.doc_id for row in stage_rows)

    assert get_sorted_ids(filtered) == sorted([-1, *range(42), 10, 45])
    assert not any("reserved" in row.text for row in filtered)
    assert get_sorted_ids(doc_deduplicated) == [-1, *range(40), 45]
    assert get_sorted_ids(passage_deduplicated) == [-1, *range(40)]
    assert [row.doc_id for row in passage_deduplicated if passage in row.text] == [2]
    assert all(
        row.n_chars == len(row.text) and row.kept == row.slot == "extra"
        for row in mixed
    )
    assert sum(row.source is None for row in mixed) == 10
    assert sum(row.source == "big" for row in mixed) == pytest.approx(
        (31 * 10) ** 0.5, abs=2
    )
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed}


def test_duplicate_ids_keep_one_row_per_distinct_text(spark):
    rng = random.Random(2)
    a, b, c, d = (generate_text(rng, 30) for _ in range(4))
    expected_rows = [
        (1, a),
        (1, b),
        (3, c),
        (4, None),
        (None, a),
        (None, d),
        (None, None),
    ]
    duplicate_rows = [
        (1, a),
        (2, a),
        (2, a),
        (4, None),
        (5, c),
        (None, d),
        (None, None),
    ]
    docs = create_documents_df(spark, expected_rows + duplicate_rows).withColumns(
        {"is_copy": F.lit(True), "count": F.lit(7)}
    )
    result = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert_rows(result, [(*row, True, 7) for row in expected_rows])


def test_packing_order_follows_mixing_schedule(spark):
    rng = random.Random(1)
    sources = ["books"] * 90 + ["code"] * 40 + [None] * 10
    rows = [
        (n, generate_text(rng, 60), None, source, None)
        for n, source in enumerate(sources)
    ]
    docs = create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    schedule = (
        interleave_sources(docs, compute_temperature_quotas(docs))
        .filter("in_mix")
        .orderBy("slot")
    )

    def get_packing_order(df):
        first_chunks = corpus_pipeline.pack_sequences(spark, df, "").filter("start = 0")
        return [
            row.doc_id
            for row in first_chunks.orderBy("sequence_id", "offset").collect()
        ]

    mixed = materialize(corpus_pipeline.mix_sources(spark, docs, ""))
    assert get_packing_order(mixed) == [row.doc_id for row in schedule.collect()]
    assert get_packing_order(docs) == list(range(len(rows)))


def test_handles_empty_input(spark):
    assert compute_outputs(spark, []) == [[]] * 5


def test_retention_rate_on_sample_data_is_within_bounds(spark):
    data_dir = data_folder("sf0.001")
    retained_count = corpus_pipeline.run(spark, data_dir).filter("start = 0").count()
    assert 0.3 < retained_count / documents(spark, data_dir).count() < 0.9
