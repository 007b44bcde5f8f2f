from courierflow.plans import fleet, inputs, status
from courierflow.plans.erasure import departed_couriers, remaining_courier_table, remaining_status_table, without_couriers

LOG = "seq long, courier_key string, payload string"


def test_only_a_last_tombstone_means_that_a_courier_left(spark):
    rows = [(1, "a", None), (2, "a", "{}"), (3, "b", "{}"), (4, "b", None), (4, "b", None), (5, None, None), (6, "b ", "{}")]
    assert [r.courier_key for r in departed_couriers(spark.createDataFrame(rows, LOG)).collect()] == ["b"]


def test_records_that_name_a_departed_courier_go(spark):
    # Made-up records: b left.
    kept = [(1, "a", '{"id":"a"}'), (2, "a", None), (3, None, '{"id":null}'), (4, "b ", '{"x":{"id":"b"}}'), (5, "a", '{"ID":"c","id":"a"}')]
    gone = [(11, "b", None), (12, "a", '{"id":"b"}'), (13, None, '{"Id":"b"}'), (14, "a", '{"ID":"a","id":"b"}'), (15, "a", '{"ID":"b","id":"a"}'),
            (16, "a", '["a"]'), (17, "a", '{"id":"a"'), (18, "a", "{'id':'a'}"), (19, "b", '{"id":"a"}')]
    departed = spark.createDataFrame([("b",)], "courier_key string")
    got = without_couriers(spark.createDataFrame(kept + gone, LOG), departed).collect()
    assert sorted(tuple(r) for r in got) == kept
    assert without_couriers(spark.createDataFrame([], LOG), departed).collect() == []


def test_filters_do_not_parse_payloads_again(spark, capsys):
    departed, log = spark.createDataFrame([("b",)], "courier_key string"), spark.createDataFrame([(1, "a", '{"id":"a"}')], LOG)
    without_couriers(log, departed).explain()
    plan = capsys.readouterr().out.lower().replace("_", "").splitlines()
    assert any("parsejson" in line for line in plan)
    assert not any("parsejson" in line for line in plan if "filter" in line.split("(")[0])


def test_stored_tables_forget_departed_couriers(spark, data_dir):
    base = str(data_dir / "sf0.01")
    departed = {r.courier_key for r in departed_couriers(inputs.raw_statuses(spark, base)).collect()}
    for before, after, key in ((status.latest_status, remaining_status_table, "courier_key"), (fleet.courier_table, remaining_courier_table, "coursierId")):
        had, has = ({r[key] for r in table(spark, base).collect()} for table in (before, after))
        assert had & departed and has == had - departed
