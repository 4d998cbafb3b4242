from reachbook.operators.sieve import apply_bloom_filter
from tests.compare import collect_sorted_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("id % 10 = 0 OR id IS NULL")
    filtered_rows = set(collect_sorted_rows(apply_bloom_filter(df, keys_df, "id")))
    assert (
        set(collect_sorted_rows(keys_df)) <= filtered_rows
        and len(filtered_rows) < 20_100
    )


def test_empty_bloom_filter_returns_no_rows(spark):
    assert apply_bloom_filter(spark.range(100), spark.range(0), "id").isEmpty()
