"""Similar product names against a comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import jobs


def all_pairs(rows):
    names = rows.select(F.trim(F.regexp_replace(F.lower("product_name"), r"\s+", " ")).alias("n"), "code").where("n <> ''")
    names = names.groupBy("n").agg(F.count_distinct("code").alias("c")).repartition(8).cache()
    a, b = names.toDF("name_a", "codes_a"), names.toDF("name_b", "codes_b")
    pairs = a.crossJoin(b).where("name_a < name_b and abs(length(name_a) - length(name_b)) <= 400").withColumn("edits", F.levenshtein("name_a", "name_b"))
    limit = F.greatest(F.length("name_a"), F.length("name_b")) * 15
    return {tuple(r) for r in pairs.where(F.col("edits") * 100 <= limit).select("name_a", "name_b", "edits", "codes_a", "codes_b").collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_equal_to_all_pairs(spark, folder, request):
    path = request.getfixturevalue(folder)
    found = jobs.similar_product_names(spark, path).collect()
    expected = all_pairs(jobs.ingest_stock_report(spark, path))
    assert len(found) == len(expected) > 0 and {tuple(r) for r in found} == expected
