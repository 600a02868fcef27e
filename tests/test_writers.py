"""Jobs that write tables: the same table after a second run, and nothing else changed."""

import datetime as dt
import os
import shutil

from tessera.operators.joins import lookup_join
from tessera.operators.ranking import grouped_median
from tessera.plans import accounts, customers, ledger, settlement
from tessera.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 5, 1, 8, 0, 0)


def rows_of(frame):
    return sorted(map(repr, frame.collect()))


def test_clean_ledger_and_masked_accounts_are_written_twice_with_one_result(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for write, want in (
        (ledger.write_clean_ledger, ledger.ledger_entry_dedup(spark, root)),
        (accounts.write_masked_accounts, accounts.pii_masked_accounts(spark, root)),
    ):
        path = f"{scratch}/{write.__name__}"
        write(spark, root, path)
        assert rows_of(write(spark, root, path)) == rows_of(want)


def test_one_month_is_replaced_alone_and_also_by_nothing(spark, data_dir, scratch):
    entries = ledger.clean_ledger(spark, os.path.join(data_dir, "sf0.001"))
    path = f"{scratch}/by_month"
    ledger.write_by_booking_month(entries, path)
    before = {r.booking_month: r["count"] for r in ledger.read_by_booking_month(spark, path).groupBy("booking_month").count().collect()}
    fewer = entries.where("booked_at < '2025-03-10' OR booked_at >= '2025-05-01'")
    ledger.write_by_booking_month(fewer, path, ["2025-03", "2025-04"])
    after = {r.booking_month: r["count"] for r in ledger.read_by_booking_month(spark, path).groupBy("booking_month").count().collect()}
    assert 0 < after["2025-03"] < before["2025-03"] and "2025-04" not in after
    assert {m: n for m, n in after.items() if m != "2025-03"} == {m: n for m, n in before.items() if m not in ("2025-03", "2025-04")}


def test_history_written_in_two_runs_equals_one_run(spark, data_dir, scratch):
    changes = spark.read.parquet(os.path.join(data_dir, "sf0.001", "account_changes.parquet"))
    middle = changes.approxQuantile("change_id", [0.5], 0.0)[0]
    accounts.write_history(spark, f"{scratch}/1", changes.where(changes.change_id <= middle))
    for _ in range(2):
        got = accounts.write_history(spark, f"{scratch}/2", changes.where(changes.change_id > middle), previous=f"{scratch}/1")
    assert rows_of(got) == rows_of(accounts.account_history_from(changes))


def test_merge_repeats_a_batch_that_stopped_half_way(spark, scratch):
    def change(change_id, account, status):
        return (change_id, account, "U", T0 + dt.timedelta(minutes=change_id), "Ann Lee", None, None, status, None, None, None, None)

    first = spark.createDataFrame([change(1, 10, "active"), change(2, 11, "active")], SCHEMAS["account_changes"])
    second = spark.createDataFrame([change(3, 10, "frozen"), change(4, 12, "active")], SCHEMAS["account_changes"])
    state = f"{scratch}/state"
    accounts.merge_changes(state, first, 0)
    # The batch stopped after its rows were in place, before readers were switched to them.
    stopped = f"{scratch}/stopped"
    shutil.copytree(state, stopped)
    accounts.merge_changes(state, second, 1)
    shutil.copytree(f"{state}/accounts", f"{stopped}/accounts", dirs_exist_ok=True, ignore=lambda at, names: [n for n in names if n == "slot=0"])
    assert {r.account_id: r.status for r in accounts.current_from_state(spark, stopped).collect()} == {10: "active", 11: "active"}
    for folder in (state, stopped):
        for _ in range(2):
            accounts.merge_changes(folder, second, 1)
            got = {r.account_id: r.status for r in accounts.current_from_state(spark, folder).collect()}
            assert got == {10: "frozen", 11: "active", 12: "active"}


def test_deleted_accounts_leave_no_personal_data(spark, scratch):
    def change(change_id, account, op, name):
        return (change_id, account, op, T0 + dt.timedelta(minutes=change_id), name, *[None] * 7)

    # Invented holders; the second batch deletes one of them.
    for n, rows in enumerate(([(1, 10, "I", "Ann Lee"), (2, 11, "I", "Bo Ray")], [(3, 10, "D", None)], [])):
        accounts.merge_changes(f"{scratch}/state", spark.createDataFrame([change(*row) for row in rows], SCHEMAS["account_changes"]), n)
    assert [r.holder_name for r in accounts.current_from_state(spark, f"{scratch}/state").collect()] == ["Bo Ray"]
    stored = spark.read.parquet(f"{scratch}/state/accounts").collect()
    assert {r.holder_name for r in stored} == {None, "Bo Ray"}
    # A change that arrives late, dated before the deletion, brings nothing back.
    late = spark.createDataFrame([change(2, 10, "U", "Ann Lee")], SCHEMAS["account_changes"])
    accounts.merge_changes(f"{scratch}/state", late, 3)
    assert [r.account_id for r in accounts.current_from_state(spark, f"{scratch}/state").collect()] == [11]


def test_full_rewrites_leave_nothing_of_the_table_before(spark, data_dir, scratch):
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    root = os.path.join(data_dir, "sf0.001")
    entries = ledger.clean_ledger(spark, root)
    ledger.write_by_booking_month(entries, f"{scratch}/months")
    fewer = entries.where("booked_at >= '2025-06-01'")
    ledger.write_by_booking_month(fewer, f"{scratch}/months")
    assert ledger.read_by_booking_month(spark, f"{scratch}/months").count() == fewer.count() < entries.count()

    settlement.write_settlement_tables(spark, root, f"{scratch}/settled")
    lines = spark.read.parquet(f"{root}/settlement_lines.parquet")
    first = lines.agg({"file_name": "min"}).first()[0]
    lines.where(lines.file_name == first).write.parquet(f"{scratch}/one/settlement_lines.parquet")
    stored = settlement.write_settlement_tables(spark, f"{scratch}/one", f"{scratch}/settled")
    want = settlement.ingest_settlement_files(spark, f"{scratch}/one")
    assert rows_of(stored["records"].select(*want.columns)) == rows_of(want)
    assert {r.file_name for r in stored["trailer_check"].collect()} == {first}


def test_median_matches_plain_python(spark):
    import statistics

    values = {"a": [0.0, 3.5, 3.5, 100.0], "b": [7.0], "c": [1.0, 2.0, 2.0, 2.0, 900.0]}
    rows = spark.createDataFrame([(k, v) for k, own in values.items() for v in own], "k string, v double")
    assert {r.k: r["median"] for r in grouped_median(rows, "k", "v").collect()} == {k: statistics.median(v) for k, v in values.items()}


def test_lookup_join_matches_null_keys_with_nothing(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, 6), (4, None)], "id long, k long")
    names = spark.createDataFrame([(5, "five"), (7, "seven")], "k long, name string")
    joined = lookup_join(rows, names, "k", "id")
    assert joined.columns == ["id", "k", "name"]
    assert {r.id: r.name for r in joined.collect()} == {1: "five", 2: None, 3: None, 4: None}


def test_erasure_runs_again_on_its_own_copies_without_effect(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    report = customers.erase_closed_accounts(spark, root, f"{scratch}/1")
    erased = {r.account_id for r in report.collect()}
    entries = spark.read.parquet(f"{scratch}/1/ledger_entries.parquet")
    assert entries.count() == spark.read.parquet(f"{root}/ledger_entries.parquet").count()
    assert entries.where(entries.account_id.isin(*erased) & (entries.description.isNotNull() | entries.tags.isNotNull())).count() == 0
    assert customers.erase_closed_accounts(spark, f"{scratch}/1", f"{scratch}/2").count() == 0
