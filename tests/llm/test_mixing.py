"""Test source mixing against hand-computed targets and the guarantees of dependent rounding."""

import numpy as np
import pytest

from latewing.llm import jobs, mixing
from latewing.sources.tables import create_literal_df
from tests.comparing import get_physical_plan, rows
from tests.llm import made_up

SCHEMA = "doc_id bigint, text string, source string"


def test_shortfall_of_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"B": 400, "a": 70, "é": 10, "😀": 0, None: 520}
    docs = create_literal_df(
        spark, [(n, "w " * n, source) for source, n in sizes.items()], SCHEMA
    )
    weights = mixing.cyclic_weights(docs)
    assert dict(weights.collect()) == {"B": 1, "a": 2, "é": 3, "😀": 1, None: 2}
    targets = dict(rows(mixing.plan_mix(docs, weights), "source_size", "target"))
    assert targets == pytest.approx(
        {400: 760 / 3, 70: 210, 10: 30, 0: 0, 520: 2 * 760 / 3}
    )


def test_each_source_is_within_half_a_document_of_target(spark, small_dir):
    result = jobs.source_mix(spark, small_dir)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    plan = result.toPandas()
    docs = made_up.read_rows(small_dir, "documents")
    sizes = {row["doc_id"]: len(made_up.split_words(row["text"])) for row in docs}
    assert dict(zip(plan.doc_id, plan["size"], strict=True)) == sizes
    assert (abs(plan.copies - plan.target / plan.source_size) < 1).all()
    by_source = plan.groupby(["source_size", "target"], as_index=False)
    source_stats = by_source.agg({"taken": "sum", "size": "max"})
    assert source_stats.target.sum() == pytest.approx(plan["size"].sum())
    assert (
        abs(source_stats.taken - source_stats.target) <= source_stats["size"] / 2
    ).all()


def test_deep_rounding_tree_is_unbiased_by_size_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 10)
    text_expr = "repeat('w ', array(1, 5, 40)[int(id % 3)]) AS text"
    docs = spark.range(9000).selectExpr("id AS doc_id", text_expr, "'web' AS source")
    weights = mixing.cyclic_weights(docs)
    plans = (mixing.plan_mix(df, weights, 1.3) for df in (docs, docs.repartition(5)))
    first, second = (rows(plan, "doc_id", "size", "copies") for plan in plans)
    assert first == second
    _, sizes, copies = np.array(first).T
    assert abs(sizes @ copies - 1.3 * sizes.sum()) <= 20
    assert [copies[sizes == n].mean() for n in (1, 5, 40)] == pytest.approx(
        [1.3] * 3, abs=0.03
    )


def test_handles_dirty_and_empty_input(spark):
    docs = made_up.make_dirty_documents(spark)
    weights = mixing.cyclic_weights(docs)
    mixed = mixing.mix_sources(docs, weights, total_share=9.0)
    assert mixed.columns == docs.columns
    assert rows(mixed, "doc_id", "copies") == [
        (n, "mine") for n in (1, 2, 3, 4) for _ in range(3)
    ]
    assert mixing.mix_sources(docs, weights.limit(0)).count() == 0
    assert (
        mixing.plan_mix(docs.limit(0), mixing.cyclic_weights(docs.limit(0))).count()
        == 0
    )
