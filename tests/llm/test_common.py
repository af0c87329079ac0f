import pytest
from pyspark.sql.functions import lit, spark_partition_id

from loanmart.llm import common
from tests.llm.support import frame, make_documents_df
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["lanes", "broadcast"])
def test_skew_safe_left_join_matches_null_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(common, "BROADCAST_BYTES", limit)
    left_df = frame(
        spark, "id long, key string", [(1, "a"), (1, "a"), (2, None), (None, "b")]
    )
    lookup_df = frame(
        spark, "key string, value int", [("a", 10), (None, 20), ("unused", 30)]
    )
    joined_df = common.skew_safe_left_join(left_df, lookup_df, ["key"], spread_by="id")
    assert to_sorted_tuples(joined_df) == [
        (None, "b", None),
        (1, "a", 10),
        (1, "a", 10),
        (2, None, 20),
    ]


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(common, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(4000).withColumn("key", lit("hot"))
    joined_df = common.skew_safe_left_join(
        skewed_df, session.sql("SELECT 'hot' key, 1 value"), ["key"], spread_by="id"
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id()).sum("value").collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1600


def test_invalid_utf8_is_sanitized_before_python_udf(spark):
    # Simulate corruption with 0xFF, a byte that is never valid in UTF-8.
    df = spark.sql("SELECT string(X'61FF62') AS text UNION ALL SELECT NULL")
    lengths_df = df.select(common.value_udf(len, "int")(common.sanitize_text("text")))
    assert to_sorted_tuples(lengths_df) == [(0,), (3,)]


@pytest.mark.parametrize("words", [1, 1 << 18], ids=["crowded", "sparse"])
def test_distinct_texts_deduplicates_regardless_of_bitmap_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(common, "BITMAP_WORDS", words)
    texts = [f"text {n}" for n in range(400)]
    docs_df = make_documents_df(
        spark, [*texts, *texts[:60], *texts[:1] * 200, None, ""]
    )
    assert to_sorted_tuples(common.distinct_texts(docs_df)) == sorted(
        (text,) for text in [*texts, ""]
    )
    assert common.distinct_texts(docs_df.limit(0)).count() == 0
