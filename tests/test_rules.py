"""Edge cases of masks, row rules, joins and dashboards on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.masking import mask_last4, show_last4
from ledgerflow.operators import conform, dashboards, governance, joins
from ledgerflow.schemas import SOURCE_TRANSACTIONS

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def tx_rows(spark, rows):
    return spark.createDataFrame(rows, SOURCE_TRANSACTIONS)


def test_mask_last4_examples(spark):
    # made-up names for the test
    df = spark.createDataFrame([(s,) for s in ["John Smith", "Anna", "Li", "", None, "王小明三", " ab\n"]], "s string")
    got = [r[0] for r in df.select(mask_last4("s")).collect()]
    assert got == ["John S****", "****", "Li", "", None, "****", "****"]


def test_show_last4_examples(spark):
    df = spark.createDataFrame([(s,) for s in ["John Smith", "John S****", "Anna", "Li", None]], "s string")
    assert [r[0] for r in df.select(show_last4("s")).collect()] == \
        ["xxxxxxmith", "xxxxxx****", "Anna", "Li", None]
    assert [r[0] for r in df.select(show_last4("s", strict=True)).collect()] == \
        ["xxxxxxmith", "xxxxxx****", "Anna", "xx", None]


def test_mask_laws_on_odd_names(spark, odd_dir):
    c = spark.read.parquet(f"{odd_dir}/bank_customers.parquet")
    out = c.select("name", mask_last4("name").alias("m"))
    bad = out.where((F.length("name") != F.length("m")) |
                    ((F.length("m") >= 4) & ~F.col("m").endswith("****")))
    assert bad.count() == 0


def test_amount_rule_boundary(spark):
    rows = [(1, 1, 1, Decimal("10000.00"), T0, "PENDING", "X"), (2, 1, 1, Decimal("10000.01"), T0, "PENDING", "X"),
            (3, 1, 1, None, T0, "PENDING", "X"), (4, 1, 1, Decimal("5.00"), T0, None, "X")]
    got = {r.tx_id: r.status_out for r in conform.amount_rule(tx_rows(spark, rows)).collect()}
    assert got == {1: "PENDING", 2: "FLAGGED", 3: "PENDING", 4: None}


def test_fraud_label_exact_match(spark):
    rows = [(i, 1, 1, Decimal("1.00"), T0, s, "X") for i, s in
            enumerate(["FLAGGED", "flagged", " FLAGGED", "PENDING", None], start=1)]
    got = [r.is_fraud for r in conform.fraud_label(tx_rows(spark, rows)).orderBy("tx_id").collect()]
    assert got == [1, 0, 0, 0, 0]


def test_landed_filter_keeps_null_city(spark):
    rows = [(1, 1, 1, Decimal("1.00"), T0, "FLAGGED", None), (2, 1, None, Decimal("1.00"), T0, "FLAGGED", "A"),
            (3, 1, 1, Decimal("1.00"), None, "FLAGGED", "A")]
    got = dashboards.flagged_by_city(tx_rows(spark, rows)).collect()
    assert [(r.city, r.flagged_count) for r in got] == [(None, 1)]


def test_top_cities_ties_by_name_null_last(spark):
    cities = ["Manila", "Bangkok", None, "Jakarta", "London", "Singapore"]
    rows = [(i + 1, 1, 1, Decimal("1.00"), T0, "FLAGGED", c) for i, c in enumerate(cities)]
    got = [r.city for r in dashboards.top_flagged_cities(tx_rows(spark, rows)).collect()]
    assert got == ["Bangkok", "Jakarta", "London", "Manila", "Singapore"]


def _customers(spark, ids):
    return spark.createDataFrame([(i, "Some Name", 40, Decimal("5000.00"), "LOW", T0) for i in ids],
                                 "customer_id bigint, name string, age int, credit_limit decimal(10,2), "
                                 "risk_profile string, created_at timestamp_ntz")


def test_key_offset_and_join(spark):
    tx = tx_rows(spark, [(1, 1, 1, Decimal("1.00"), T0, "OK", None), (2, 2, 1, Decimal("2.00"), T0, "OK", None)])
    cust = _customers(spark, [101, 102])
    assert joins.key_offset(tx, cust) == 100
    assert joins.offset_key_join(tx, cust).count() == 2


def test_auto_offset_misaligns_when_lowest_customer_has_no_transaction(spark):
    tx = tx_rows(spark, [(1, 2, 1, Decimal("1.00"), T0, "OK", None), (2, 3, 1, Decimal("2.00"), T0, "OK", None)])
    cust = _customers(spark, [1, 2, 3])
    assert joins.key_offset(tx, cust) == -1
    right = {(r.user_id, r.customer_id) for r in joins.offset_key_join(tx, cust, 0).collect()}
    assert right == {(2, 2), (3, 3)}


def test_key_offset_empty_side_is_an_error(spark):
    tx = tx_rows(spark, [])
    with pytest.raises(joins.EmptyInputError):
        joins.key_offset(tx, _customers(spark, [1]))


def test_banking_dataset_one_row_per_transaction(spark):
    tx = tx_rows(spark, [(1, 1, 7, Decimal("1.00"), T0, "OK", "A")])
    cust = _customers(spark, [1])
    merchants = spark.createDataFrame([(7, "Shop", "RETAIL", "LOW", "B", T0)],
                                      "merchant_id bigint, merchant_name string, category string, risk_level string, "
                                      "city string, created_at timestamp_ntz")
    accounts = spark.createDataFrame(
        [(f"ACC-1700000000000-{i}", 1, "SAVINGS", Decimal("10.00"), "SGD", "ACTIVE", T0) for i in (11, 12, 13)],
        "account_id string, customer_id bigint, account_type string, balance decimal(15,2), currency string, "
        "status string, opened_at timestamp_ntz")
    rows = joins.banking_dataset(tx, cust, merchants, accounts, offset=0).collect()
    assert len(rows) == 1 and rows[0].account_count == 3 and rows[0].total_balance == 30.0
    assert rows[0].merchant_city == "B" and rows[0].city == "A"


def test_join_coverage_laws_on_odd(spark, odd_dir):
    t = {n: spark.read.parquet(f"{odd_dir}/bank_{n}.parquet")
         for n in ["transactions", "customers", "merchants", "accounts"]}
    summary, orphans = joins.join_coverage(t)
    for r in summary.collect():
        assert r.matched_keys + r.orphan_keys == r.distinct_keys
    per = {r.relation: r.orphan_keys for r in summary.collect()}
    listed = {r.relation: r["count"] for r in orphans.groupBy("relation").count().collect()}
    assert all(per[k] == listed.get(k, 0) for k in per)


def test_join_coverage_empty_parent(spark):
    tx = tx_rows(spark, [(1, 1, 1, Decimal("1.00"), T0, "OK", None)])
    empty = _customers(spark, [])
    merchants = spark.createDataFrame([], "merchant_id bigint")
    accounts = spark.createDataFrame([], "customer_id bigint")
    summary, _ = joins.join_coverage({"transactions": tx, "customers": empty, "merchants": merchants,
                                      "accounts": accounts})
    rows = {r.relation: r for r in summary.collect()}
    assert rows["transactions.user_id+1000->customers"].matched_keys == 0
    assert rows["accounts.customer_id->customers"].child_rows == 0


def test_tag_based_masking_reads_tags(spark):
    tx = tx_rows(spark, [(1, 5, 1, Decimal("1.00"), T0, "OK", None)])
    cust = _customers(spark, [1005])
    out = governance.tag_based_masking(tx, cust)
    row = out.collect()[0]
    assert row.user_id is None and row.name == "Some ****" and row.customer_id == 1005
    assert set(governance.tagged_columns(out)) == {"user_id", "name"}


def test_role_view_unknown_role_is_masked(spark):
    cust = _customers(spark, [1])
    assert governance.role_masked_view(cust, "admin").first().name == "Some ****"
    assert governance.role_masked_view(cust, "someone").first().name == "xxxxx****"


def test_explanation_prompt_wording(spark):
    tx = tx_rows(spark, [(1, 1, 1, Decimal("25000.00"), T0, "FLAGGED", None)])
    out = joins.explanation_prompts(tx, _customers(spark, [1001])).first().prompt
    assert out == "Explain why a $25k transaction for a customer with a $5k limit was flagged."


def test_customer_exposure_matches_brute_force_with_a_hot_payer(spark):
    customer_schema = ("customer_id bigint, name string, age int, credit_limit decimal(10,2), "
                       "risk_profile string, created_at timestamp_ntz")
    # made-up customers and transactions for the test; user 1 pays a third of all rows
    customers = [(1001 + i, f"Person {i}", 30 + i, Decimal("0.00") if i == 2 else Decimal(1000 * (i + 1)),
                  "LOW", T0) for i in range(4)]
    tx = []
    for i in range(30):
        user = 1 if i % 3 == 0 else 1 + (i % 4)
        status = "FLAGGED" if i % 5 == 0 else "COMPLETED"
        amount = None if i == 7 else Decimal(f"{10 + i}.25")
        tx.append((i + 1, user, 7, amount, T0 + dt.timedelta(minutes=i), status, "Kuala Lumpur"))
    tx.append((99, 9, 7, Decimal("5.00"), T0, "FLAGGED", None))  # payer with no customer
    got = {r["customer_id"]: r for r in joins.customer_exposure(
        tx_rows(spark, tx), spark.createDataFrame(customers, customer_schema)).collect()}
    limits = {c[0]: float(c[3]) for c in customers}
    want = {}
    for _, user, _, amount, _, status, _ in tx:
        cid = user + 1000
        if amount is None or cid not in limits:
            continue
        n, total, flagged = want.get(cid, (0, Decimal(0), Decimal(0)))
        want[cid] = (n + 1, total + amount, flagged + (amount if status == "FLAGGED" else 0))
    assert set(got) == set(want)
    for cid, (n, total, flagged) in want.items():
        r = got[cid]
        assert (r.transaction_count, r.total_amount, r.flagged_amount) == (n, float(total), float(flagged))
        assert r.total_to_limit == (None if limits[cid] == 0 else float(total) / limits[cid])


def test_fraud_rate_by_hour_counts_every_landed_row(spark):
    rows = [(i + 1, 1, 1, Decimal("1.00"), T0 + dt.timedelta(minutes=37 * i),
             "FLAGGED" if i % 2 else "PENDING", None) for i in range(40)]
    rows.append((100, 1, 1, Decimal("1.00"), None, "FLAGGED", None))  # no time: not landed
    got = dashboards.fraud_rate_by_hour(tx_rows(spark, rows)).collect()
    assert sum(r.transaction_count for r in got) == 40
    assert all(0 <= r.tx_hour <= 23 and r.flagged_share == r.flagged_count / r.transaction_count for r in got)


def test_merchant_risk_mismatch_on_no_transactions_is_empty(spark):
    merchants = spark.createDataFrame(
        [(7, "Shop", "GAMING", "LOW", "Penang", T0)],
        "merchant_id bigint, merchant_name string, category string, risk_level string, city string, "
        "created_at timestamp_ntz")
    assert dashboards.merchant_risk_mismatch(tx_rows(spark, []), merchants).count() == 0


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_ordered_prefix_ranks_equal_a_sorted_count(spark, buckets):
    from ledgerflow.operators.ordering import ordered_prefix
    # a hot leading value (a third of the rows), nulls in it, and more buckets than distinct values
    rows = [(None if i % 11 == 0 else (5 if i % 3 == 0 else i % 7), i, i % 4) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b int, w int")
    got = {(r.a, r.b): (r.rank, r.run) for r in ordered_prefix(
        ordered_prefix(df, ["a", "b"], "rank", buckets=buckets), ["a", "b"], "run", value=F.col("w"),
        buckets=buckets).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    run = 0
    for rank, (a, b, w) in enumerate(ordered, start=1):
        run += w
        assert got[(a, b)] == (rank, run)


def test_ranks_stay_exact_in_a_large_file_with_more_columns(spark, scratch):
    from ledgerflow.operators.ordering import ordered_prefix
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("a"), F.md5(F.col("id").cast("string")).alias("b"))
    rows.coalesce(1).write.parquet(f"{scratch}/rows")
    ranked = ordered_prefix(spark.read.parquet(f"{scratch}/rows"), ["a"], "rank", buckets=16)
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (200_000, 1, 200_000)
    assert ranked.orderBy("a").limit(3).select("rank").collect() == [(1,), (2,), (3,)]


def test_feed_values_end_where_the_text_ends(spark):
    from ledgerflow.functions import json_values as J
    lines = spark.createDataFrame([('"12.50\\n"',), ('"2026-03-01 09:00:00\\n"',), ("1.00499999999995",)], "j string")
    v = J.parse(F.col("j"))
    got = lines.select(J.money_value(v), J.time_value(v), J.money_decimal(v)).collect()
    assert [tuple(r) for r in got[:2]] == [(None, None, None)] * 2 and str(got[2][2]) == "1.00"
