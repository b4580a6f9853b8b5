"""Feed records: parsing, validation reasons, keys and collisions, on lines built here."""

import datetime as dt
from ledgerflow.operators.feed_records import validated_feed
from ledgerflow.plans import ingest
from ledgerflow.sources.feed import json_records_read

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
GOOD = '{"user_id": 5, "merchant_id": 7, "amount": 12.5, "tx_time": "2026-03-01 09:00:00", "status": "OK"}'


def lines(spark, payloads, feed="transactions", batch=1):
    rows = [(i + 1, batch, feed, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "line_id bigint, batch_id bigint, feed string, "
                                       "received_at timestamp_ntz, payload string")


def reasons_by_item(df):
    return {(r.line_id, r.item): (r.accepted, list(r.reasons)) for r in df.collect()}


def test_validation_reasons(spark):
    payloads = [
        GOOD,
        '{"user_id": 5, "merchant_id": 7, "amount": "abc", "tx_time": "2026-03-01 09:00:00", "status": "OK"}',
        '{"user_id": 5, "merchant_id": 7, "amount": "-12.50", "tx_time": "2026-03-01 09:00:00", "status": "OK"}',
        '{"user_id": "5", "merchant_id": 7.5, "amount": 1, "tx_time": "2026-03-01T09:00:00", "status": "OK"}',
        '{"USER_ID": 5, "merchant_id": 7, "amount": 1, "tx_time": "2026-03-01 09:00:00", "status": "OK"}',
        '{"user_id": 5, "merchant_id": 7, "amount": 1, "tx_time": "01/03/2026 09:00", "status": null}',
        '{"user_id": 5, "merc',
        "[]",
        "",
        f"[{GOOD}, {GOOD.replace('12.5', 'null')}]",
        '{"user_id": 9999999999, "merchant_id": 7, "amount": 1, "tx_time": "2026-03-01 09:00:00", '
        '"status": "' + "S" * 21 + '", "location": "' + "L" * 51 + '", "channel": "web"}',
    ]
    got = reasons_by_item(validated_feed(lines(spark, payloads), "transactions"))
    assert got[(1, 1)] == (True, [])
    assert got[(2, 1)] == (False, ["type:amount"])
    assert got[(3, 1)] == (True, [])
    assert got[(4, 1)] == (False, ["type:user_id", "type:merchant_id", "type:tx_time"])
    assert got[(5, 1)] == (False, ["missing:user_id"])
    assert got[(6, 1)] == (False, ["type:tx_time", "missing:status"])
    assert got[(7, 0)] == (False, ["unparseable"])
    assert got[(8, 0)] == (False, ["unparseable"])
    assert got[(9, 0)] == (False, ["unparseable"])
    assert got[(10, 1)] == (True, []) and got[(10, 2)] == (False, ["missing:amount"])
    assert got[(11, 1)] == (False, ["type:user_id", "length:status", "length:location"])


def test_accepted_records_are_typed(spark):
    row = validated_feed(lines(spark, [GOOD.replace("12.5", '"-12.50"')]), "transactions").first()
    assert row.amount == -12.5 and row.user_id == 5 and row.tx_time == dt.datetime(2026, 3, 1, 9)
    assert row.city is None


def test_json_read_marks_wrong_kinds(spark):
    payloads = [GOOD, '{"user_id": "5", "amount": 3, "status": 4}', "null"]
    got = {(r.line_id, r.item): r for r in json_records_read(lines(spark, payloads)).collect()}
    assert not got[(1, 1)].corrupt and got[(1, 1)].amount == 12.5
    bad = got[(2, 1)]
    assert bad.corrupt and bad.user_id is None and bad.status is None and bad.amount == 3.0
    assert got[(3, 0)].corrupt


def test_quarantine_report_counts_each_reason(spark):
    feed = lines(spark, ['{"user_id": "x"}', "", GOOD])
    got = {(r.feed, r.reason): r.records for r in ingest.quarantine_report(feed).collect()}
    assert got[("transactions", "type:user_id")] == 1
    assert got[("transactions", "missing:amount")] == 1
    assert got[("transactions", "unparseable")] == 1
