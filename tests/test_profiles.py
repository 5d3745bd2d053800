from tagloom.operators.profiles import paginate_profiles, rated_item_tags, diff_weights
from tagloom.operators.vocabulary import build_paged_index
from tests.support import assert_same_rows, create_df

ITEM_TAGS_SCHEMA = "item_id bigint, tag string, freq bigint"
WEIGHTS_SCHEMA = "user_id bigint, tag string, weight double"


def test_contribution_is_rating_sum_times_tag_frequency(spark):
    ratings = [(1, 5, 4.0), (1, 5, 0.5), (1, 6, 3.0), (2, 6, 1.0), (2, 9, 5.0)]
    result_df = rated_item_tags(
        create_df(spark, ratings, "user_id bigint, item_id bigint, rating double"),
        create_df(
            spark,
            [(5, "fog", 2), (5, "sea", 1), (6, "fog", 3), (7, "sun", 1)],
            ITEM_TAGS_SCHEMA,
        ),
    )
    expected = [(1, 5, "fog", 2, 9.0), (1, 5, "sea", 2, 4.5), (1, 6, "fog", 1, 9.0)]
    expected += [(2, 6, "fog", 1, 3.0)]
    columns = ["user_id", "item_id", "tag", "n_ratings", "contribution"]
    assert_same_rows(result_df.select(columns), expected)


def test_index_pages_are_filled_in_item_id_order(spark):
    postings = [(item, "fog", 1) for item in (30, -1, 2**40, 4, 100)] + [(7, "sea", 9)]
    pages = build_paged_index(create_df(spark, postings, ITEM_TAGS_SCHEMA), page_size=2)
    expected = [
        ("fog", 1, 2, [-1, 4]),
        ("fog", 2, 2, [30, 100]),
        ("fog", 3, 1, [2**40]),
    ]
    assert_same_rows(pages, [*expected, ("sea", 1, 1, [7])])


def test_profile_pages_are_sorted_by_weight_including_hot_users(spark, tiny_limits):
    hot_user_weights = [
        ("z", -1.0),
        *((f"t{n:02}", float(n // 4)) for n in range(21)),
        ("é", 5.0),
    ]
    rows = [(1, *entry) for entry in reversed(hot_user_weights)] + [
        (2, tag, 0.0) for tag in "cab"
    ]
    entries = [{"tag": tag, "weight": weight} for tag, weight in hot_user_weights]
    expected = [
        (1, page + 1, 8, 23, entries[3 * page : 3 * page + 3]) for page in range(8)
    ]
    expected += [(2, 1, 1, 3, [{"tag": tag, "weight": 0.0} for tag in "abc"])]
    assert_same_rows(
        paginate_profiles(create_df(spark, rows, WEIGHTS_SCHEMA), page_size=3), expected
    )


def test_diff_includes_added_and_removed_zero_weights(spark):
    old_df = create_df(
        spark,
        [(1, "a", 0.0), (1, "b", 2.0), (1, "c", 3.0), (2, "a", 1e999)],
        WEIGHTS_SCHEMA,
    )
    new_df = create_df(
        spark,
        [(1, "d", 0.0), (1, "b", 2.1), (1, "c", 3 + 1e-7), (2, "a", 1e999)],
        WEIGHTS_SCHEMA,
    )
    expected = [(1, "a", 0.0, None), (1, "b", 2.0, 2.1), (1, "d", None, 0.0)]
    assert_same_rows(diff_weights(old_df, new_df), expected)
