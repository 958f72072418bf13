import pytest
from pyspark.sql.functions import xxhash64

from aeromart.operators import sieve
from aeromart.operators.sieve import Sieve
from tests.support import collect_multiset, make_df, values


@pytest.mark.parametrize(("words", "most_caught"), [(sieve.WORDS, 402), (1, 1202)])
def test_duplicate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = make_df(
        spark, "id int", [(i,) for i in [None, None, *range(1000), *range(200)]]
    )
    candidates_df, unique_df = Sieve.of_repeats(df, xxhash64("id")).split(
        df, xxhash64("id")
    )
    assert collect_multiset(candidates_df) + collect_multiset(
        unique_df
    ) == collect_multiset(df)
    assert set(values(unique_df, "id")) <= set(range(200, 1000))
    assert candidates_df.count() == most_caught
