from pyspark.sql import functions as F

from courierflow.functions.json_decode import parse
from courierflow.sources.store import materialize


def test_rewritten_input_gives_a_new_table(spark, tmp_path):
    path = str(tmp_path / "in.parquet")

    def total():
        spark.range(size).coalesce(1).write.mode("overwrite").parquet(path)
        # The same file name as before, with other rows.
        part = next((tmp_path / "in.parquet").glob("part-*"))
        part.rename(tmp_path / "in.parquet" / "part-0.parquet")
        spark.catalog.refreshByPath(path)
        source = spark.read.parquet(path)
        return materialize(spark, "counted", lambda: source.agg(F.count("*").alias("n")), [source]).first().n

    for size in (3, 5):
        assert total() == size


def test_nothing_may_follow_a_json_value(spark):
    # Made-up payloads with text after the value.
    texts = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1} xyz': False, '{"a":1}}': False, '{"a":1}]': False, '{"a":1},{"b":2}': False, '{"a":1},"v":2': False, "": False, "null": True, "[1]": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_lookups_by_service_add_up(spark, data_dir):
    from courierflow.plans import status

    tables = str(data_dir / "sf0.001")
    answered = status.status_lookup(spark, tables)
    rows = status.status_lookup_by_service(spark, tables).collect()
    assert sum(r.lookups for r in rows) == answered.count()
    assert sum(r.found for r in rows) == answered.filter("found").count()
    assert all(r.found + r.malformed + r.unknown == r.lookups for r in rows), rows
    assert sum(r.malformed for r in rows) == answered.filter("not found").filter(
        "courier_key is null or not courier_key rlike '^(0|[1-9][0-9]*)$'"
    ).count()
