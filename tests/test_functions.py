"""Column expressions against the Python string and number semantics they mirror."""

from __future__ import annotations

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import (
    MISSING_TOKENS,
    blank_to_null,
    capitalize_first,
    fill_missing,
    number_or_zero,
    title_case,
)

from tests.conftest import raw_dir


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_matches_python_on_real_cities(spark):
    cities = pq.read_table(f"{raw_dir('sf0.01')}/customers.parquet").column("customer_city")
    values = sorted({c for c in cities.to_pylist() if c is not None})
    assert _apply(spark, values, title_case) == [v.title() for v in values]


def test_title_case_examples(spark):
    values = ["santa barbara d'oeste", "MOGI-GUACU", "são josé", "  padded\tcity ", "", "1abc"]
    assert _apply(spark, values, title_case) == [
        "Santa Barbara D'Oeste", "Mogi-Guacu", "São José", "  Padded\tCity ", "", "1Abc",
    ]


_TEXT = st.text(
    alphabet=st.sampled_from(list("abcXYZ éÉçÇãÃ'-_ 1\t.ñÑ")), min_size=0, max_size=24
)


@settings(max_examples=40, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=20))
def test_title_and_capitalize_property(spark, values):
    assert _apply(spark, values, title_case) == [v.title() for v in values]
    assert _apply(spark, values, capitalize_first) == [v.capitalize() for v in values]


def test_capitalize_first(spark):
    assert _apply(spark, ["Pet_CARE", "toys and games", "health_BEAUTY", ""], capitalize_first) == [
        "Pet_care", "Toys and games", "Health_beauty", "",
    ]


def test_number_or_zero(spark):
    values = ["300", "300.0", " 12 ", "1e3", "abc", "1,5", "7kg", "-", "inf", "NaN", "", None,
              ".5", "5.", "+2", "-3.5e-1", "2f", "0x1p3"]
    want = [300.0, 300.0, 12.0, 1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
            0.5, 5.0, 2.0, -0.35, 0.0, 0.0]
    assert _apply(spark, values, number_or_zero) == want


def test_fill_missing_and_blank(spark):
    values = list(MISSING_TOKENS) + [None, " NA", "na", "x"]
    assert _apply(spark, values, fill_missing) == [""] * (len(MISSING_TOKENS) + 1) + [" NA", "na", "x"]
    assert _apply(spark, [" ", "\t", "", "a ", None], blank_to_null) == [None, None, None, "a ", None]
