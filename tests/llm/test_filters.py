import numpy as np

from tagloom.llm.filters import build_bloom_filter, split_by_bloom_filter
from tagloom.session import overridden
from tests.support import tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(spark.range(-5000, 5000))
    assert bloom_filter.may_hold(np.arange(-5000, 5000)).all()
    assert bloom_filter.may_hold(np.arange(5000, 1_000_000)).mean() < 1e-4


def test_split_separates_unmatched_rows_unless_filter_is_saturated(spark):
    df = spark.range(3000).toDF("key")
    keys_df = spark.range(0, 3000, 10).toDF("key")
    candidates, unmatched = map(set, map(tuples, split_by_bloom_filter(df, keys_df)))
    assert set(tuples(keys_df)) <= candidates and len(candidates) < 310
    assert sorted([*candidates, *unmatched]) == tuples(df)

    with overridden(spark, {"spark.tagloom.broadcastBytes": "16"}):
        assert [
            split_df.count() for split_df in split_by_bloom_filter(df, keys_df)
        ] == [3000, 0]
