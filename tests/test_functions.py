"""Tests for the shared SQL expression helpers. Malformed inputs are synthetic test data."""

import math
import random
import uuid
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from alicerce.functions import dates, numeric, parsing
from alicerce.functions.draws import KeyedRandom
from alicerce.functions.expressions import quoted, with_columns_evaluated_once
from tests.compare import to_tuples


@pytest.fixture(params=["spark", "cluster_like"])
def evaluate(request):
    """Evaluate a SQL expression for each value of column ``x``, with ANSI mode on and off."""
    session = request.getfixturevalue(request.param)

    def evaluate_expression(expression, values):
        df = session.createDataFrame(pa.table({"x": list(values)})).selectExpr(
            f"{expression} AS y"
        )
        return [result for (result,) in to_tuples(df)]

    return evaluate_expression


def test_rounds_scaled_value_half_away_from_zero(evaluate):
    rng = random.Random(1)
    values = [rng.randrange(-(10**6), 10**6) / 1000 for _ in range(2000)] + [
        1e20,
        0.125,
        -0.125,
    ]
    expected = [
        float(Decimal(x * 100).quantize(1, ROUND_HALF_UP)) / 100 for x in values
    ]
    assert evaluate(numeric.rounded("x", 2), values) == expected


def test_rounding_preserves_nulls_and_avoids_negative_zero(evaluate):
    null, zero = evaluate(numeric.rounded("x", 2), [None, -0.001])
    assert null is None and math.copysign(1, zero) == 1


def test_quotient_rounds_half_away_from_zero(evaluate):
    assert evaluate(numeric.rounded_quotient("x", "200", 2), [201, -201]) == [
        1.01,
        -1.01,
    ]
    assert evaluate(numeric.rounded_quotient("1", "x", 2), [0]) == [None]


def test_date_parsing_is_strict(evaluate):
    valid = {
        "01/02/2023": date(2023, 2, 1),
        " 1/2/2023 ": date(2023, 2, 1),
        "29/02/2024": date(2024, 2, 29),
        "31/12/0999": date(999, 12, 31),
    }
    invalid = [
        "29/02/2023",
        "0/1/2023",
        "1/13/2023",
        "1/2/23",
        "2023-02-01",
        "1/2/2023 0h",
        "",
    ]
    actual = evaluate(parsing.parse_day_month_year("x"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_decimal_parsing_is_strict(evaluate):
    valid = {"0,05": 0.05, " -0.50 ": -0.5, "+3": 3.0}
    invalid = ["1.234,56", ",5", "5,", "1e2", "NaN", "1 2", "0,5\n", "٥", ""]
    actual = evaluate(parsing.parse_decimal("x"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_postcode_requires_exactly_eight_ascii_digits(evaluate):
    actual = evaluate(
        parsing.parse_postcode_prefix("x"),
        ["CEP 01.310-100", "1310-100", "013101000", ""],
    )
    assert actual == [1310, None, None, None]


def test_duration_counts_month_boundaries(evaluate):
    end_dates = [date(2024, 2, 1), date(2024, 1, 1), date(2023, 12, 31), None]
    assert evaluate(dates.calendar_month_diff("DATE'2024-01-31'", "x"), end_dates) == [
        1,
        0,
        -1,
        None,
    ]


def test_quoting_preserves_special_characters(evaluate):
    text = 'd\'Água \\ "x"'
    assert evaluate(quoted(text), [1]) == [text]


def test_keyed_random_covers_range_and_generates_valid_uuids(evaluate):
    rng = KeyedRandom(42, "x")
    assert set(evaluate(rng.whole("die", 1, 6), range(200))) == {1, 2, 3, 4, 5, 6}
    ids = evaluate(rng.uuid(), range(200))
    assert len(set(ids)) == 200 and {uuid.UUID(text).version for text in ids} == {4}


def test_expensive_column_is_evaluated_once_when_filtered(spark):
    df = with_columns_evaluated_once(spark.range(3), digest="sha1(string(id))").where(
        "digest > 'a'"
    )
    assert df._jdf.queryExecution().optimizedPlan().toString().count("sha1(") == 1
