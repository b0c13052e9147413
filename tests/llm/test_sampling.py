"""The bounded sample against ordering everything, and models fitted on nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellscope.llm import language_id
from cellscope.llm.sampling import hash_sample


@pytest.mark.parametrize("n", [0, 1, 50, 900, 5000])
def test_sample_equals_the_first_by_hash(spark, n):
    # Half of the rows share one key, so the first limit can leave too few.
    rows = spark.range(2000).withColumn("key", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")))
    want = rows.orderBy(F.xxhash64("key", "id"), "key", "id").limit(n)
    found = hash_sample(rows.repartition(7), n, "key", "id")
    assert sorted(found.collect()) == sorted(want.collect())
    assert hash_sample(rows, n, "key").count() == min(n, 2000)


def test_language_of_an_empty_stored_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert language_id.document_languages(spark, str(tmp_path)).isEmpty()
