"""Lines of delivered files are picked by file without dealing them by file."""

from __future__ import annotations

from skuline.sources.csv_feed import lines_of_files


def test_lines_stay_where_they_are(spark):
    lines = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "source_file string, line int")
    files = spark.createDataFrame([("a", "x"), ("c", "y")], "source_file string, header string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # tables too large to be sent whole by Spark's own choice
    try:
        picked = lines_of_files(lines, files)
        assert sorted(map(tuple, picked.collect())) == [("a", 1, "x"), ("a", 1, "x"), ("c", 3, "y")]
        assert "Exchange hashpartitioning" not in picked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
