import datetime as dt

from dinehouse.sources.feed import ChangeLog, by_record, landed_bodies, reject_reason, rejects

from helpers import Feed, line


def build(spark):
    f = Feed()
    first = f.add("order_detail", "insert", "2024-02-08 10:00:00",
                  line(1, 9, "12.50", "2024-02-08 10:00:00"))
    f.replay(first)  # the same record delivered twice
    # the same body re-sent under a new offset is a new record
    f.add(None, None, None, None, raw=first[4])
    f.add("customer", "update", "2024-02-07 23:59:59",
          {"id": 5, "phone_number": None, "username": "x"}, old={"username": "y"})
    # malformed or unroutable bodies, made up for the test
    f.add(None, None, None, None, raw='{"table":"order_detail","ts":17')
    f.add(None, None, None, None, raw='[1, 2]')
    f.add(None, None, None, None, raw='{"table":"coupons","ts":1}')
    f.add(None, None, None, None, raw='{"table":5,"ts":1}')
    f.add(None, None, None, None, raw='{"table":"payment","ts":"1707350400"}')
    f.add(None, None, None, None, raw='{"table":"payment","ts":1.5}')
    f.add(None, None, None, None, raw='{"table":"payment"}')
    return f


def test_landing_drops_replays_and_keeps_resent_bodies(spark):
    f = build(spark)
    landed = landed_bodies(f.frame(spark)).collect()
    tables = sorted((r.source_table, r.dt) for r in landed)
    assert tables == [("customer", dt.date(2024, 2, 7)), ("order_detail", dt.date(2024, 2, 8)),
                      ("order_detail", dt.date(2024, 2, 8))]


def test_rejects_carry_the_first_reason(spark):
    f = build(spark)
    got = sorted((r.topic_offset, r.reason) for r in rejects(f.frame(spark)).collect())
    assert [r for _, r in got] == ["not_json", "not_json", "no_table", "no_table", "no_ts",
                                   "no_ts", "no_ts"]


def test_bodies_are_not_sorted_as_they_are_read(spark, small_folder):
    from dinehouse.sources.inputs import read_feed

    plan = by_record(read_feed(spark, small_folder))._jdf.queryExecution().executedPlan().toString()
    compared, read = plan.split("Exchange")
    assert "Aggregate" in compared and "Aggregate" not in read and "Sort" not in read


def test_every_record_is_landed_or_rejected_never_both(spark, odd_folder):
    from dinehouse.sources.inputs import read_feed
    from dinehouse.sources.feed import parse

    feed = read_feed(spark, odd_folder)
    keys = feed.select("topic_partition", "topic_offset").distinct().count()
    landed = parse(feed).where("routable").select("topic_partition", "topic_offset").distinct()
    rejected = rejects(feed).select("topic_partition", "topic_offset")
    assert landed.count() + rejected.count() == keys
    assert landed.intersect(rejected).count() == 0


def test_records_are_typed_and_exact(spark):
    f = build(spark)
    log = ChangeLog.from_feed(f.frame(spark))
    rows = log.records("order_detail").collect()
    assert len(rows) == 2
    assert {str(r.amount) for r in rows} == {"12.50"}
    assert {r.order_info_id for r in rows} == {"9"}
    raw = log.raw_table("customer", "2024-02-01", "2024-02-09").collect()
    assert raw[0].old == {"username": "y"} and raw[0].data.phone_number is None


def test_only_whole_json_objects_are_landed_whatever_is_read(spark):
    # bodies cut off or altered for the test
    f = Feed()
    whole = f.add("order_detail", "insert", "2024-02-08 10:00:00",
                  line(1, 9, "12.50", "2024-02-08 10:00:00"))[4]
    for end in range(len(whole)):
        f.add(None, None, None, None, raw=whole[:end])
    for body in (whole + " x", whole + whole, whole + "] [", whole + ",1] }", whole.replace('"', "'")):
        f.add(None, None, None, None, raw=body)
    f.rows.append((1, 1, dt.datetime(2024, 2, 8), "{}", None))
    f.add(None, None, None, None, raw=whole.replace(", ", ",\n", 1))
    feed = f.frame(spark)
    log = ChangeLog.from_feed(feed)
    assert log.parsed.count() == len(log.parsed.collect()) == 2
    assert log.records("order_detail", fields=["id"]).select("id").count() == 2
    assert rejects(feed).where("reason = 'not_json'").count() == len(f.rows) - 2


def test_accepted_bodies_are_not_typed_whole():
    """The type of a whole body costs more than parsing it; only rejects need it."""
    accepted, rejected = reject_reason().split("THEN NULL")
    assert "'$[0]'" not in accepted and "'$[0]'" in rejected


def test_previous_values_keep_the_text_of_money(spark):
    f = Feed()
    f.add("order_detail", "update", "2024-02-08 10:00:00", line(1, 9, "13.00", "2024-02-08 10:00:00"),
          old={"amount": 12.5, "sku_num": 2, "shop_id": None})
    old = f.log(spark).raw_table("order_detail", "2024-02-01", "2024-02-09").head().old
    assert old == {"amount": "12.50", "sku_num": "2", "shop_id": None}


def test_stored_lines_give_back_bodies_with_line_breaks(spark):
    from dinehouse.streaming.landing import as_received, one_line

    body = '{"table":"payment",\r\n"ts":1}'
    got = spark.createDataFrame([(body,)], "body string").selectExpr(f"{one_line()} AS value")
    assert "\n" not in got.head().value and "\r" not in got.head().value
    assert got.selectExpr(as_received()).head()[0] == body
