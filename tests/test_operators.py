"""Validate the generic operators against brute-force results, with groups spanning partitions."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import pyarrow as pa
import pytest

from alicerce.errors import DataQualityError, JobError
from alicerce.operators import checks
from alicerce.operators.components import connected_components
from alicerce.operators.joins import broadcast_if_small, join_groups, split_by_bitmap
from alicerce.operators.ordering import OrderedGroups, with_cumulative_sums
from alicerce.operators.quantiles import compute_medians, compute_percentiles
from alicerce.operators.raking import rake
from alicerce.operators.timeline import as_of_join, with_period_sums
from tests.compare import assert_same_rows, to_tuples


def table(spark, columns: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "z", None]
    return [
        (rng.choice(keys), n, rng.randrange(5), rng.choice([None, n]))
        for n in range(600)
    ]


def test_ordered_groups_match_sequential_reference(cluster_like, skewed_rows):
    groups = defaultdict(list)
    for row in skewed_rows:
        groups[row[0]].append(row)
    expected = []
    for group in groups.values():
        amounts, notes = [row[2] for row in group], [
            None,
            *(row[3] for row in group),
            None,
        ]
        expected += [
            (*row, sum(amounts[: i + 1]), sum(amounts), notes[i], notes[i + 2])
            for i, row in enumerate(group)
        ]

    df = table(cluster_like, "key position amount note", skewed_rows)
    ordered = OrderedGroups.of(df, ["key"], ["position"])
    result = ordered.with_totals("amount").with_previous("note").with_next("note")
    assert_same_rows(result.rows, expected)

    slice_sizes = Counter(row[-1] for row in to_tuples(ordered.stored))
    assert max(slice_sizes.values()) < len(groups["hot"]) / 2


def test_ties_spanning_partitions_get_same_cumulative_sums(cluster_like):
    values = [*range(100), *[50] * 300, *[99] * 3]
    actual_df = with_cumulative_sums(
        table(cluster_like, "x amount", zip(values, values)), "x", "amount"
    )
    expected = [
        (
            x,
            x,
            sum(y for y in values if y < x),
            sum(y for y in values if y <= x),
            sum(values),
        )
        for x in values
    ]
    assert_same_rows(actual_df, expected)


def test_percentiles_use_nearest_rank_method(cluster_like):
    df = table(
        cluster_like, "key x", [("a", x) for x in (4, 1, 2, 2, None)] + [("b", None)]
    )
    expected = [("a", 25, 4, 1), ("a", 26, 4, 2), ("a", 75, 4, 2), ("a", 100, 4, 4)]
    assert_same_rows(compute_percentiles(df, ["key"], "x", [25, 26, 75, 100]), expected)


@pytest.mark.parametrize("resolution", [10, 10_000])
def test_medians_are_exact_at_any_resolution(cluster_like, resolution):
    rng = random.Random(4)
    groups = {
        size: [rng.random() for _ in range(size)]
        for size in [*range(1, 60), 5000, 5001]
    }
    groups[None] = [1.0] * 50 + [2.0] * 50
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rng.shuffle(rows)
    medians_df = compute_medians(
        table(cluster_like, "key x", [*rows, (0, None)]), ["key"], "x", resolution
    )
    expected = [(key, len(xs) + 1, statistics.median(xs)) for key, xs in groups.items()]
    assert_same_rows(medians_df, [*expected, (0, 1, None)])


def test_as_of_join_matches_effective_record_and_preserves_all_facts(cluster_like):
    jan = date(2024, 1, 1)
    feb = date(2024, 2, 1)
    mar = date(2024, 3, 1)
    history_df = table(
        cluster_like, "key since price", [("a", feb, 1), ("a", mar, 2), (None, jan, 3)]
    )
    facts = [
        ("a", jan),
        ("a", feb),
        ("a", feb),
        ("a", date.max),
        ("a", None),
        (None, mar),
    ]
    joined_df = as_of_join(
        table(cluster_like, "key day", facts), history_df, ["key"], "day", "since"
    )
    expected_matches = [
        (None, None),
        (feb, 1),
        (feb, 1),
        (mar, 2),
        (None, None),
        (None, None),
    ]
    assert_same_rows(
        joined_df, [fact + match for fact, match in zip(facts, expected_matches)]
    )


def test_period_sums_match_brute_force_monthly_totals(cluster_like):
    monthly_rows = [("a", month, 2**month) for month in (2, 3, 5, 8)]
    periods = [
        (key, start, stop) for key in "ab" for start in range(10) for stop in range(10)
    ]
    expected = [
        (
            key,
            start,
            stop,
            sum(
                n for k, month, n in monthly_rows if k == key and start <= month < stop
            ),
        )
        for key, start, stop in periods
    ]
    facts_df = table(cluster_like, "key first stop", [*periods, ("a", None, 9)])
    monthly_df = table(cluster_like, "key month n", monthly_rows)
    sums_df = with_period_sums(
        facts_df, monthly_df, ["key"], "first", "stop", into="sums"
    )
    assert_same_rows(
        sums_df.select(*facts_df.columns, "sums.n"), [*expected, ("a", None, 9, 0)]
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(100), 100)
    hub_edges = [(500, leaf) for leaf in range(400, 600)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (900, 900), (700, 701), (701, 700)]
    expected = (
        [(n, 0) for n in range(1, 100)]
        + [(n, 400) for n in range(401, 600)]
        + [(701, 700)]
    )
    edges_df = table(spark, "a b", edges).repartition(4, "b")
    assert_same_rows(connected_components(edges_df), expected)


def test_join_groups_matches_null_keys(spark):
    left_df = table(spark, "k a", [(None, 1), (1, 2)])
    right_df = table(spark, "k b", [(None, 3), (2, 4)])
    assert to_tuples(join_groups(left_df, right_df, ["k"])) == [(None, 1, 3)]


def test_split_by_bitmap_separates_matched_and_unmatched_keys(spark):
    matched_df, unmatched_df = split_by_bitmap(
        spark.range(-70, 200), "id", spark.range(-64, 128, 63)
    )
    assert (
        sorted(to_tuples(matched_df)) == [(-64,), (-1,), (62,), (125,)]
        and unmatched_df.count() == 266
    )


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    numbers_df = session.range(20_000).selectExpr(
        "id % 3 AS few", "xxhash64(id) AS many"
    )

    def has_broadcast_hint(column):
        lookup_df = broadcast_if_small(numbers_df.select(column).distinct())
        return (
            "strategy=broadcast"
            in lookup_df._jdf.queryExecution().analyzed().toString()
        )

    assert has_broadcast_hint("few") and not has_broadcast_hint("many")


def test_raking_meets_targets_or_returns_null_when_infeasible(spark):
    def compute_weights(cells):
        cells_df = table(spark, "row col n row_target col_target", cells)
        raked_df = rake(cells_df, "n", {"row": "row_target", "col": "col_target"})
        return [weight for *_, weight in to_tuples(raked_df)]

    feasible_cells = [("a", "x", 2, 3, 1), ("a", "y", 2, 3, 1), ("b", "y", 4, 1, 1)]
    assert compute_weights(feasible_cells) == pytest.approx([2, 1, 0.5], rel=1e-9)
    assert compute_weights([("a", "x", 5, 3, 1), ("b", "y", 5, 1, 1)]) == [None, None]
    assert (
        compute_weights([("a", "x", 2, 1, 1), ("a", "y", 2, 1, 1), ("b", "y", 4, 3, 1)])
        == [None] * 3
    )


def test_raking_handles_many_cells_and_raises_when_max_steps_exceeded(spark):
    cells_df = spark.range(50**3).selectExpr(
        *(f"string(id DIV {50**dim} % 50) AS d{dim}" for dim in range(3)),
        "1 + id % 7 AS n",
        "1 + id % 50 AS rising",
        "1 AS level",
    )
    targets = {"d0": "rising", "d1": "level", "d2": "level"}
    raked_df = rake(cells_df, "n", targets).selectExpr(
        "d0", "n * weight / rising AS relative"
    )
    normalized_totals = [
        total for _, total in to_tuples(raked_df.groupBy("d0").sum("relative"))
    ]
    assert normalized_totals == pytest.approx([normalized_totals[0]] * 50, rel=1e-9)
    with pytest.raises(JobError, match="after 1 steps"):
        rake(cells_df, "n", targets, max_steps=1)


def test_runs_all_checks_and_reports_violations_in_single_error(spark):
    df = table(spark, "k v", [(1, None), (1, 2), (1, 3), (None, None), (None, -1)])
    quality_checks = [
        checks.HAS_ROWS_CHECK,
        checks.check_not_null("filled", ["k", "v"]),
        checks.check_unique("keyed", ["k"]),
        checks.check_no_rows_where("positive", "v <= 0"),
        checks.QueryCheck("own_query", lambda input_df: input_df.where("v > 9")),
    ]
    report = checks.run_checks(df, quality_checks, prefix="t_")
    assert_same_rows(
        report,
        [
            ("t_has_rows", 0, "PASS"),
            ("t_filled", 3, "FAIL"),
            ("t_keyed", 2, "FAIL"),
            ("t_positive", 1, "FAIL"),
            ("t_own_query", 0, "PASS"),
        ],
    )
    with pytest.raises(
        DataQualityError, match=r"t_filled \(3\), t_keyed \(2\), t_positive \(1\)$"
    ):
        checks.raise_on_violations(checks.log_report(report))
