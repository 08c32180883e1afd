import datetime as dt

import pytest

from dinehouse.plans import dimensions as DM
from dinehouse.plans import warehouse
from dinehouse.plans.warehouse import Warehouse
from dinehouse.sources.inputs import Inputs

from helpers import Feed, empty_snapshots, rows_of

B = dt.date(2024, 2, 7)
D = dt.date(2024, 2, 8)
DAYS = [D, dt.date(2024, 2, 9), dt.date(2024, 2, 10)]


def feed():
    # customers, phone numbers and names are made up for the test
    f = Feed()
    f.add("customer", "bootstrap-insert", "2024-02-07 21:01:00",
          {"id": 1, "phone_number": "13812345678", "username": "王小明"})
    f.add("customer", "bootstrap-insert", "2024-02-07 21:02:00",
          {"id": 2, "phone_number": None, "username": None})
    f.add("customer", "update", "2024-02-08 08:00:00",
          {"id": 1, "phone_number": "13900000000", "username": "王小明"})
    f.add("customer", "update", "2024-02-08 09:00:00",
          {"id": 1, "phone_number": "13700000000", "username": "Ana "})
    f.add("customer", "insert", "2024-02-08 10:00:00",
          {"id": 3, "phone_number": "15000000000", "username": "bo"})
    return f


def test_masked_bootstrap_versions(spark):
    got = sorted(tuple(r) for r in DM.dim_customer_zip_init(feed().log(spark), B).collect())
    assert got == [("1", "138*", "明*", B, dt.date(9999, 12, 31), dt.date(9999, 12, 31)),
                   ("2", None, None, B, dt.date(9999, 12, 31), dt.date(9999, 12, 31))]


def test_last_change_of_the_day_opens_one_version(spark):
    rows = DM.customer_versions(feed().log(spark), B, D).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append((r.start_date, r.end_date, r.phone_number, r.username))
    assert sorted(by_id["1"]) == [(B, B, "138*", "明*"), (D, dt.date(9999, 12, 31), "137*", " *")]
    assert by_id["3"] == [(D, dt.date(9999, 12, 31), "150*", "o*")]
    for versions in by_id.values():
        assert sum(1 for v in versions if v[1] == dt.date(9999, 12, 31)) == 1


def stored_history(spark, root):
    """A stored warehouse whose customer 1 changes on two days, customer 2 on the third only."""
    f = feed()
    f.add("customer", "update", "2024-02-09 08:00:00",
          {"id": 1, "phone_number": "13600000000", "username": "Ana"})
    f.add("customer", "update", "2024-02-10 08:00:00",
          {"id": 2, "phone_number": "13500000000", "username": "Li"})
    log = f.log(spark)
    wh = Warehouse(spark, root, Inputs(f.frame(spark), log, empty_snapshots(spark)), B)
    wh.land_changes([B, *DAYS])
    wh.open_customers()
    return wh, rows_of(DM.customer_versions(log, B, DAYS[-1]).collect())


def history(wh):
    return rows_of(wh.read("dim", "dim_customer_zip").select(
        "id", "phone_number", "username", "start_date", "end_date", "dt").collect())


def test_replayed_days_leave_the_same_history(spark, scratch):
    wh, want = stored_history(spark, scratch)
    for _ in range(2):
        for day in DAYS:
            wh.advance_customers([day])
        assert history(wh) == want
    wh.advance_customers(DAYS)
    assert history(wh) == want


@pytest.mark.parametrize("stopped_at", range(len(DAYS)))
def test_a_stop_between_the_writes_leaves_no_duplicates(spark, scratch, monkeypatch, stopped_at):
    wh, want = stored_history(spark, scratch)
    write = warehouse.overwrite_partition

    def stop(df, path, day):
        raise InterruptedError(day)

    for day in DAYS[:stopped_at]:
        wh.advance_customers([day])
    monkeypatch.setattr(warehouse, "overwrite_partition", stop)
    with pytest.raises(InterruptedError):
        wh.advance_customers([DAYS[stopped_at]])
    monkeypatch.setattr(warehouse, "overwrite_partition", write)
    for day in DAYS[stopped_at:]:
        wh.advance_customers([day])
    assert history(wh) == want


def test_as_of_lookup(spark):
    versions = DM.customer_versions(feed().log(spark), B, D)
    got = sorted((r.id, r.phone_number) for r in DM.customer_as_of(versions, B).collect())
    assert got == [("1", "138*"), ("2", None)]
