import pytest
from pyspark.sql import functions as F

from boardwright.llm.repeated_spans import remove_repeated_spans
from boardwright.llm.simhash import drop_near_duplicates
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def colliding(spark):
    """Return two unrelated texts with the same 32-bit hash."""
    texts = spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("text"))
    groups = texts.groupBy(F.hash("text")).agg(
        F.sort_array(F.collect_list("text")).alias("texts")
    )
    return groups.where("size(texts) = 2").agg(F.min("texts")).first()[0]


def test_span_removal_distinguishes_texts_with_same_id_and_hash(spark, colliding):
    repeated, unique = colliding
    deduped = remove_repeated_spans(
        documents(spark, [(1, repeated), (1, unique), (2, repeated)]), length=20
    )
    assert dict(deduped.select("text", "kept_text").collect()) == {
        repeated: "",
        unique: unique,
    }


def test_near_dedup_keeps_distinct_texts_with_same_id_and_hash(spark, colliding):
    deduped = drop_near_duplicates(documents(spark, [(1, text) for text in colliding]))
    assert sorted(row.text for row in deduped.collect()) == colliding
