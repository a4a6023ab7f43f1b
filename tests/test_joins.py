"""Hot-key split joins equal the plain join, on data built with one dominant key."""

from pyspark.sql import functions as F

from marquee.operators.joins import lookup_join, top_keys


def skewed(spark):
    # made-up rows: key 'k0' holds a third of them, plus nulls and unknown keys
    big = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("k0"))
        .when(F.col("id") % 101 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
        .alias("key"),
        F.col("id").alias("v"),
    )
    lookup = spark.range(0, 990).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), (F.col("id") * 2).alias("w")
    )
    return big, lookup


def test_lookup_join_equals_plain_join(spark):
    big, lookup = skewed(spark)
    for how in ("left", "inner"):
        for hot in (0, 1, 5, 100):
            got = lookup_join(big, lookup, "key", how, hot=hot)
            want = big.join(lookup, "key", how)
            assert got.columns == want.columns
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, (how, hot)


def test_top_keys_is_bounded_and_finds_the_hot_key(spark):
    big, _ = skewed(spark)
    top = [r.key for r in top_keys(big, "key", 5).collect()]
    assert len(top) == 5 and top[0] == "k0" and None not in top


def test_hot_key_is_spread_over_partitions(spark):
    big, lookup = skewed(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(big, lookup, "key", "left", hot=5, spread=8)
        sizes = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        plain = big.join(lookup, "key", "left").groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    total = big.count()
    # the plain join puts the whole hot key (a third of the rows) on one reducer
    assert max(r["count"] for r in plain) >= total / 3
    assert max(r["count"] for r in sizes) < total / 4


def test_null_keys_are_spread_over_partitions(spark):
    big, lookup = skewed(spark)
    big = big.withColumn("key", F.expr("if(key = 'k0', null, key)"))  # now a third of the keys is null
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(big, lookup, "key", "left", spread=8)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == big.count() and max(sizes) < sum(sizes) / 4


def test_counts_from_another_source(spark):
    big, lookup = skewed(spark)
    source = big.select(F.col("key").alias("k"))
    got = lookup_join(big, lookup, "key", "inner", hot_source=source, hot_column="k")
    want = big.join(lookup, "key", "inner")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_partition_count_left_at_its_default(spark):
    big, lookup = skewed(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        assert lookup_join(big, lookup, "key", "inner").count() == big.join(lookup, "key").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
