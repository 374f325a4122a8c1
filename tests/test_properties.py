"""Properties of newest-row-per-key over generated rows (odd values included)."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commerce_lake.functions.dedup import latest_first, latest_per_key, newest_first
from tests.compare import normalize

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "k string, updated_at timestamp, _ingested_at timestamp, v int"

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(0, 3).map(lambda d: BASE + timedelta(days=d))),
        st.integers(0, 3).map(lambda h: BASE + timedelta(hours=h)),
        st.one_of(st.none(), st.integers(-2, 2)),
    ),
    max_size=25,
)


def newest(df):
    return latest_per_key(df, ["k"], [newest_first("updated_at"), latest_first("_ingested_at")])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_newest_row_is_idempotent_and_ignores_order(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = normalize(newest(df).collect())
    assert normalize(newest(newest(df)).collect()) == once
    shuffled = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(3)
    assert normalize(newest(shuffled).collect()) == once
    assert len(once) == len({r[0] for r in data})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, split=st.integers(0, 25))
def test_folding_in_two_parts_equals_one_pass(spark, data, split):
    first, second = data[:split], data[split:]
    one = normalize(newest(spark.createDataFrame(data, SCHEMA)).collect())
    folded = newest(
        newest(spark.createDataFrame(first, SCHEMA)).unionByName(spark.createDataFrame(second, SCHEMA))
    )
    assert normalize(folded.collect()) == one


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pairs=st.lists(
        st.tuples(
            st.integers(-10**12, 10**12),
            st.one_of(st.integers(-10**6, -1), st.integers(1, 10**6), st.just(0)),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_exact_ratio_rounds_once_half_away_from_zero(spark, pairs):
    from decimal import Decimal
    from fractions import Fraction

    from commerce_lake.functions.exprs import exact_ratio

    # numerators are cents (two places), denominators whole counts
    df = spark.createDataFrame(
        [(Decimal(n).scaleb(-2), d) for n, d in pairs], "num decimal(18,2), den bigint"
    )
    got = [r[0] for r in df.select(exact_ratio("num", "den", 2, 0, 2, factor=100)).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
            continue
        # exact value in hundredths, rounded half away from zero with integers
        exact = Fraction(n, 100) / d * 100 * 100
        p, q = abs(exact.numerator), exact.denominator
        hundredths = (2 * p + q) // (2 * q) * (-1 if exact < 0 else 1)
        assert value == Decimal(hundredths).scaleb(-2), (n, d, value, hundredths)
