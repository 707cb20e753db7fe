"""Check fair-queueing source mixing against independently computed targets. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from brackish.llm import frames, queries
from brackish.llm.mixing import cyclic_weights, fixed_weights, mix_sources
from brackish.session import session_settings
from tests.llm.support import document, sample_rows, table, tokenize_words
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def make_corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = (
        ["hot"] * 300
        + ["B", "a", "é", "\U0001f600", "\uffff", None] * 40
        + ["tiny"] * 2
    )
    rows = [
        document(doc_id, "w\t" * rng.randrange(30), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        document(-1, None, "silent"),
        document(-2, " \n", "hot"),
        document(None, "no id", "a"),
    ]
    return [*rows, *edge_cases, rows[7]]


def compute_exact_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(tokenize_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        scale = Fraction(
            sizes.total() - sum(capped.values()),
            sum(weights[name] for name in weights.keys() - capped),
        )
        targets = {
            name: capped.get(name, weight * scale) for name, weight in weights.items()
        }
        if not (
            newly_capped := {
                name: 3 * sizes[name]
                for name in targets
                if targets[name] > 3 * sizes[name]
            }
        ):
            return {
                name: (sizes[name], pytest.approx(float(target)))
                for name, target in targets.items()
            }
        capped |= newly_capped


def assert_meets_targets(report: list, rows: list[tuple]) -> None:
    assert {
        row.source: (row.source_size, row.target) for row in report
    } == compute_exact_targets(rows)
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in report)
    assert (
        0
        <= sum(row.size - row.taken for row in report)
        < max(row.size for row in report)
    )
    for source in {row.source for row in report}:
        source_rows = [row for row in report if row.source == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(table(spark, make_corpus(), "documents"), cyclic_weights())


def test_sources_meet_capped_targets(mix):
    report = mix.report().collect()
    assert len(report) == len(make_corpus()) - 1
    assert_meets_targets(report, make_corpus())
    assert {row.copies for row in report if row.source == "tiny"} == {3}


def test_every_prefix_preserves_source_proportions(mix):
    targets = {row.source: row.target for row in mix.sources.collect()}
    running_totals = Counter()
    for draw in sorted(mix.draws.collect(), key=lambda draw: draw.position):
        assert draw.position == running_totals.total()
        running_totals[draw.source] += draw.size
        assert draw.finish == pytest.approx(
            running_totals[draw.source] / targets[draw.source]
        )
        assert all(
            abs(running_totals[source] - min(draw.finish, 1) * target) < 60
            for source, target in targets.items()
        )


def test_apply_repeats_rows_by_copy_count_without_python_udfs(spark, mix):
    docs = table(spark, make_corpus(), "documents")
    copies = {row.doc_id: row.copies for row in mix.report().collect()}
    mixed = mix.apply(docs)
    assert_same_rows(
        mixed, [row for row in collect_rows(docs) for _ in range(copies[row[0]])]
    )
    assert not any(
        operator in get_executed_plan(mix.report())
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_in_order_returns_same_rows_sorted_by_draw_position(spark, mix):
    docs = table(spark, make_corpus(), "documents")
    ordered = mix.in_order(docs, "words_before").collect()
    assert_same_rows([row[:-1] for row in ordered], mix.apply(docs))
    draws = list(dict.fromkeys((row.words_before, row.doc_id) for row in ordered))
    assert draws == sorted(collect_rows(mix.draws.select("position", "doc_id")))


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    reordered_mix = mix_sources(
        table(spark, make_corpus()[::-1], "documents").repartition(7), cyclic_weights()
    )
    assert_same_rows(reordered_mix.draws, mix.draws)


def test_oversized_budget_samples_weighted_sources_for_max_epochs(spark):
    rows = [
        document(1, "w " * 200_000, "long"),
        document(2, "a b", None),
        document(3, "c", "unlisted"),
    ]
    mixed = mix_sources(
        table(spark, rows, "documents"),
        fixed_weights({"long": 0.1, None: 5}),
        10**9,
        max_epochs=2,
    )
    assert_same_rows(
        mixed.report().select("doc_id", "taken"), [(1, 400_000), (2, 4), (3, 0)]
    )


def test_broadcast_size_includes_source_name_length(spark, monkeypatch):
    monkeypatch.setattr(frames, "LOOKUP_BYTES", 10_000)
    docs = table(
        spark, [document(doc_id, "w", "s" * 2000) for doc_id in range(10)], "documents"
    )
    mix = mix_sources(docs, cyclic_weights())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        plans = [
            get_executed_plan(mixed) for mixed in (mix.apply(docs), mix.in_order(docs))
        ]
    assert all("Join" in plan and "Broadcast" not in plan for plan in plans)


def test_empty_corpus_returns_empty_mix(spark):
    assert (
        mix_sources(table(spark, [], "documents"), cyclic_weights()).report().isEmpty()
    )


def test_sample_corpus_meets_targets(spark, sample_dir):
    assert_meets_targets(
        queries.source_mix(spark, sample_dir).collect(),
        sample_rows(sample_dir, "documents"),
    )
