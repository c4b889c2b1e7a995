"""Distributed ordering operators agree with a plain Python computation on random inputs."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from steeped.operators import sequence

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5), st.integers(-1000, 1000)),
    min_size=0,
    max_size=60,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def keyed(rows):
    # A unique tiebreaker makes the order total, as the operators expect.
    return [(g, k, i, Decimal(v) / 100) for i, (g, k, v) in enumerate(rows)]


@SETTINGS
@given(rows=ROWS, slices=st.integers(1, 7), target=st.integers(-2, 20))
def test_running_total_and_target_match_python(spark, rows, slices, target):
    data = keyed(rows)
    df = spark.createDataFrame(data, "g string, k int, i int, v decimal(10,2)")
    got = {r.i: r.before for r in sequence.running_total(df, ["g"], ["k", "i"], "v", "before", slices=slices).collect()}
    expected, totals = {}, {}
    for g, k, i, v in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        expected[i] = totals.get(g, Decimal(0))
        totals[g] = expected[i] + v
    assert got == expected
    kept = {r.i for r in sequence.take_until_target(df, ["g"], ["k", "i"], "v", target, slices=slices).collect()}
    assert kept == {i for i, before in expected.items() if before < target}


@SETTINGS
@given(rows=ROWS, slices=st.integers(1, 7), offset=st.integers(0, 50))
def test_dense_ids_match_python(spark, rows, slices, offset):
    data = keyed(rows)
    df = spark.createDataFrame(data, "g string, k int, i int, v decimal(10,2)")
    got = {r.i: r.dense_id for r in sequence.assign_dense_ids(df, ["k", "i"], offset=offset, slices=slices).collect()}
    order = sorted(data, key=lambda r: (r[1], r[2]))
    assert got == {r[2]: offset + n + 1 for n, r in enumerate(order)}


@SETTINGS
@given(rows=ROWS, seed=st.integers(0, 3))
def test_pick_is_a_member_of_its_group(spark, rows, seed):
    data = keyed(rows)
    df = spark.createDataFrame(data, "g string, k int, i int, v decimal(10,2)")
    picks = {r.g: r.i for r in sequence.pick_one_per_group(df, ["g"], "i", seed).collect()}
    assert set(picks) == {r[0] for r in data}
    assert all(data[i][0] == g for g, i in picks.items())
    again = {r.g: r.i for r in sequence.pick_one_per_group(df.repartition(3), ["g"], "i", seed).collect()}
    assert again == picks


PRICE_TEXT = st.builds(
    lambda pre, dollar, whole, frac, post: f"{pre}{dollar}{whole}{frac}{post}",
    st.sampled_from(["", " ", "\t", "\xa0"]),
    st.sampled_from(["", "$"]),
    st.integers(0, 99999999).map(str),
    st.one_of(st.just(""), st.just("."), st.integers(0, 9999).map(lambda n: "." + str(n).zfill(4)), st.integers(0, 9).map(lambda n: f".{n}")),
    st.sampled_from(["", " ", "\r", " \n"]),
)


@SETTINGS
@given(prices=st.lists(PRICE_TEXT, min_size=1, max_size=30))
def test_price_parsing_matches_decimal_half_up(spark, prices):
    from decimal import ROUND_HALF_UP

    from steeped.functions.text import price_exact

    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, price string")
    got = {r.i: r.v for r in df.select("i", price_exact("price").alias("v")).collect()}
    for i, p in enumerate(prices):
        text = p.replace("$", "").strip()
        assert got[i] == Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


# Python's whitespace characters mixed with letters, spaces inside kept.
TEXT = st.text(
    alphabet=st.sampled_from(list(" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        　") + list("aBç黒-")),
    max_size=12,
)


@SETTINGS
@given(values=st.lists(TEXT, min_size=1, max_size=30))
def test_strip_matches_python(spark, values):
    from steeped.functions.text import strip, strip_lower

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.s, r.l) for r in df.select("i", strip("v").alias("s"), strip_lower("v").alias("l")).collect()}
    assert got == {i: (v.strip(), v.strip().lower()) for i, v in enumerate(values)}
