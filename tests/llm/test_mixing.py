"""Tests for mix targets against an iterative reference, and for training order against the schedule integrals."""

from collections import Counter
from itertools import cycle

import pytest

from isotherm.llm.mixing import explode_in_training_order, plan_mix
from isotherm.llm.recipe import plan_curriculum_mix
from tests.conftest import configured
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    make_prose,
    table,
    with_clashing_columns,
)

SCHEDULES_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (1.5 * sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 2 * sizes[source]
            for source, weight in uncapped.items()
            if rate * weight > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_targets(plan: list) -> None:
    sizes = Counter()
    sampled = Counter()
    max_doc_size = Counter()
    for row in plan:
        sizes[row.source] += row["size"]
        sampled[row.source] += row.taken
        max_doc_size[row.source] = max(max_doc_size[row.source], row["size"])
    targets = reference_targets(sizes)
    assert all(row.target == pytest.approx(targets[row.source]) for row in plan)
    assert all(
        row.source_size == sizes[row.source]
        and row.taken in (0, row["size"], 2 * row["size"])
        for row in plan
    )
    assert all(
        abs(sampled[source] - targets[source]) <= max_doc_size[source] / 2 + 1e-6
        for source in sizes
    )


def test_edge_case_sources_and_rows_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 12 + [
        "B",
        "B",
        "a",
        "a",
        "a",
        "",
        None,
        None,
        "Ａ",
        "\U0001f600",
    ]
    rows = [
        (i, make_prose(i, i % 37), "en", source)
        for i, source in zip(range(900), cycle(sources))
    ]
    rows += [(*row, None, "odd") for row in make_edge_case_rows()] + [
        (5_000, None, "en", "silent")
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    plan = plan_curriculum_mix(docs_df).collect()
    assert len(plan) == len(rows) and all(
        row["size"] == len((row.text or "").encode().split()) for row in plan
    )
    assert_meets_targets(plan)
    assert_extra_columns_preserved(plan, "positions", "SIZE", "target")
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert sorted(
            plan_curriculum_mix(docs_df.repartition(5)).collect(), key=str
        ) == sorted(plan, key=str)


def test_training_order_follows_schedules(spark):
    cdf_by_source = {
        "steady": lambda time: time,
        "rising": lambda time: time**2,
        "late": lambda time: max(2 * time - 1, 0) ** 2,
    }
    schedules = [
        ("steady", [1.0, 1.0]),
        ("rising", [0.0, 2.0]),
        ("late", [0.0, 0.0, 4.0]),
        ("off", [0.0, 0.0]),
    ]
    sources = cycle([*cdf_by_source, "off", "unlisted"])
    docs_df = make_documents(
        spark,
        [(i, "two words", "en", source) for i, source in zip(range(1_000), sources)],
    )
    plan_df = plan_mix(
        docs_df, table(spark, SCHEDULES_SCHEMA, schedules), volume=0.9, max_epochs=2
    )
    samples = explode_in_training_order(plan_df).collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert {row.source for row in samples} == cdf_by_source.keys()
    for source, cdf in cdf_by_source.items():
        source_rows = [row for row in samples if row.source == source]
        assert [cdf(row.position) for row in source_rows] == pytest.approx(
            [(rank + 0.5) / 300 for rank in range(300)]
        )
        assert [row.epoch for row in source_rows] == [0] * 200 + [1] * 100


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="non-negative"):
        plan_mix(
            make_documents(spark, [(1, "a", "en", "s")]),
            table(spark, SCHEDULES_SCHEMA, [("s", [2.0, -1.0])]),
        ).collect()
