"""Consecutive numbering equals row_number over a window, also with a hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from termtrends.operators.numbering import number_rows


def _frame(spark):
    # A third of the rows share run 1; slopes repeat so ties are broken by term and id.
    ids = spark.range(3000)
    return ids.select(
        F.col("id").alias("model_output_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 17 + 2).alias("model_run_id"),
        ((F.col("id") * 7919) % 101 / 10.0).alias("coef_time"),
        F.concat(F.lit("t"), (F.col("id") % 53).cast("string")).alias("headline_term"),
    )


def test_matches_window_row_number_with_hot_key(spark):
    df = _frame(spark)
    order = [F.col("coef_time").desc(), F.col("headline_term").asc(), F.col("model_output_id").asc()]
    ours = number_rows(df, order, ["model_run_id"], "rank", num_partitions=13)
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("model_run_id").orderBy(*order)))
    a = sorted(tuple(r) for r in ours.select("model_output_id", "rank").collect())
    b = sorted(tuple(r) for r in expected.select("model_output_id", "rank").collect())
    assert a == b


def test_global_numbering_and_empty_input(spark):
    df = _frame(spark)
    ours = number_rows(df, [F.col("model_output_id").desc()], name="n", num_partitions=7)
    assert [r["model_output_id"] for r in ours.orderBy("n").collect()] == list(range(2999, -1, -1))
    empty = number_rows(df.limit(0), [F.col("model_output_id").asc()], name="n")
    assert empty.count() == 0 and "n" in empty.columns
