"""Every version of each account with the period in which it held.

The stored history only grows: a load appends the versions that begin with its changes,
and a period's end is read from the version after it.  So nothing stored is rewritten when changes
arrive, and a load that is repeated after a failure replaces its own versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.audit import ACCOUNT_COLUMNS
from ledgerflow.session import materialize
from ledgerflow.sources.lake import Lake

VERSIONS = "account_versions"
STATE = [c for c in ACCOUNT_COLUMNS if c != "account_id"]
ACCOUNT_TYPES = {"customer_id": "bigint", "account_type": "string", "balance": "decimal(15,2)", "currency": "string",
                 "status": "string", "opened_at": "timestamp_ntz"}


def _versions(rows: DataFrame, valid_from, exists) -> DataFrame:
    return rows.select("account_id", valid_from.cast("timestamp_ntz").alias("valid_from"), exists.alias("exists"),
                       *[F.col(c).cast(ACCOUNT_TYPES[c]).alias(c) for c in STATE])


def _append(lake: Lake, versions: DataFrame, source: str, since, until) -> None:
    number = lake.next_batch_id(VERSIONS)
    lake.write_batch(versions, VERSIONS, number)
    written = lake.spark.read.parquet(f"{lake.table_path(VERSIONS)}/_batch_id={number}").count()
    lake.record_load(source, VERSIONS, number, since, until, written, written, 0)


def start_history(lake: Lake, accounts: DataFrame) -> None:
    """Store ``accounts`` as the first state; does nothing once there is one."""
    if lake.last_load(VERSIONS) is None:
        _append(lake, _versions(accounts, F.lit(None), F.lit(True)), "accounts", None, None)


def _changes_by_moment(edits: DataFrame) -> DataFrame:
    """Edits of one account at one moment as a single change.

    ``reset`` is the last INSERT or DELETE; ``balance`` and ``status`` hold the last value set, in a
    struct, since an INSERT may set null.  An account then has at most one row for each
    moment, however often it is edited, and tasks combine edits before they are exchanged.
    """
    op = F.upper("op")
    resets = op.isin("INSERT", "DELETE")
    row = F.struct((op == "INSERT").alias("exists"), "customer_id", "account_type", "currency",
                   F.col("edited_at").alias("opened_at"))

    def last(applies, value):
        return F.max(F.when(applies, F.struct("edit_id", value.alias("set"))))["set"]

    return (edits.where(resets | (op == "UPDATE")).groupBy("account_id", F.col("edited_at").alias("valid_from"))
            .agg(last(resets, row).alias("reset"),
                 *[last(resets | F.col(c).isNotNull(), F.struct(F.col(c).alias("value"))).alias(c) for c in ("balance", "status")]))


def add_changes(lake: Lake, edits: DataFrame) -> None:
    """Append the versions that ``edits`` begin; edits up to the time of the last load count as applied.

    All edits of one moment must arrive in the same load.  They take effect in the order of
    ``edit_id``; only the state after the last of them is a version.  UPDATE sets balance and
    status where given, and ignores absent accounts; INSERT replaces the whole row; DELETE
    ends it.  An edit that changes nothing begins no version.
    """
    since = lake.last_load(VERSIONS)["cursor_hi"]
    new = edits if since is None else edits.where(F.col("edited_at") > F.lit(since).cast("timestamp_ntz"))
    until = new.agg(F.max("edited_at")).first()[0]
    if until is None:
        return
    changes = materialize(_changes_by_moment(new), "account-changes")
    newest = Window.partitionBy("account_id").orderBy(F.desc_nulls_last("valid_from"))
    known = (lake.scan(VERSIONS).join(changes.select("account_id").distinct(), "account_id", "left_semi")
             .withColumn("_age", F.row_number().over(newest)).where("_age = 1")
             .select("account_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                     F.struct("exists", "customer_id", "account_type", "currency", "opened_at").alias("reset"),
                     *[F.struct(F.col(c).alias("value")).alias(c) for c in ("balance", "status")], F.lit(True).alias("_known")))
    in_order = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("valid_from"), F.desc_nulls_last("_known"))
    now = {c: F.last(c, ignorenulls=True).over(in_order) for c in ("reset", "balance", "status")}
    states = known.unionByName(changes, allowMissingColumns=True).withColumns(now).select(
        "account_id", "valid_from", "_known", F.when(F.col("reset.exists"), F.struct(
            "reset.customer_id", "reset.account_type", F.col("balance.value").alias("balance"), "reset.currency",
            F.col("status.value").alias("status"), "reset.opened_at")).alias("state"))
    changed = (states.withColumn("_before", F.lag("state").over(in_order))
               .where(F.col("_known").isNull() & ~F.col("state").eqNullSafe(F.col("_before")))
               .select("account_id", "valid_from", F.col("state").isNotNull().alias("exists"), "state.*"))
    _append(lake, _versions(changed, F.col("valid_from"), F.col("exists")), "account edits", since, until)


def account_periods(lake: Lake) -> DataFrame:
    """Each version with the period it held: null ``valid_from`` is the first state, null ``valid_to`` the present."""
    in_order = Window.partitionBy("account_id").orderBy(F.asc_nulls_first("valid_from"))
    return (lake.scan(VERSIONS).withColumn("valid_to", F.lead("valid_from").over(in_order)).where("exists")
            .select("account_id", "valid_from", "valid_to", *STATE))


ACCOUNT_HISTORY_SQL = """
WITH e AS (
  SELECT account_id, edited_at AS moment, edit_id, upper(op) AS op, customer_id, account_type, balance, currency, status,
         edited_at AS opened_at
  FROM branch_edits WHERE upper(op) IN ('INSERT', 'UPDATE', 'DELETE')
  UNION ALL
  SELECT account_id, NULL, NULL, 'INSERT', customer_id, account_type, balance, currency, status, opened_at
  FROM bank_accounts),
lives AS (
  SELECT *, count(*) FILTER (op <> 'UPDATE') OVER (PARTITION BY account_id ORDER BY moment NULLS FIRST, edit_id NULLS FIRST
                                                   ROWS UNBOUNDED PRECEDING) AS life FROM e),
states AS (
  SELECT account_id, moment, edit_id, first_value(op) OVER w = 'INSERT' AS here,
         CASE WHEN here THEN {'customer_id': first_value(customer_id) OVER w, 'account_type': first_value(account_type) OVER w,
           'balance': last_value(balance IGNORE NULLS) OVER w, 'currency': first_value(currency) OVER w,
           'status': last_value(status IGNORE NULLS) OVER w, 'opened_at': first_value(opened_at) OVER w} END AS s
  FROM lives
  WINDOW w AS (PARTITION BY account_id, life ORDER BY moment NULLS FIRST, edit_id NULLS FIRST ROWS UNBOUNDED PRECEDING)),
moments AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY account_id, moment ORDER BY edit_id DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM moments
  QUALIFY s IS DISTINCT FROM lag(s) OVER (PARTITION BY account_id ORDER BY moment NULLS FIRST)),
periods AS (
  SELECT account_id, moment AS valid_from, lead(moment) OVER (PARTITION BY account_id ORDER BY moment NULLS FIRST) AS valid_to, s
  FROM changes)
SELECT account_id, valid_from, valid_to, s.customer_id, s.account_type, s.balance, s.currency, s.status, s.opened_at
FROM periods WHERE s IS NOT NULL
"""
