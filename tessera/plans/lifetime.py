"""Outlook on accounts: how long they stay open, and where their balance stands at the end of the month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.text import is_eur, norm_lower
from tessera.plans.fraud import ALL_ENTRIES_CTE, hub_entries
from tessera.plans.ledger import clean_ledger
from tessera.sources.tables import Tables

MONEY = "decimal(18,2)"


def survival(lifetimes: DataFrame, by: str) -> DataFrame:
    """Kaplan-Meier estimate per ``by`` from rows with ``days`` and ``closed``.

    Rows that are not closed count as at risk up to their ``days``. One row for each number of days
    after which some closed.
    """
    ends = lifetimes.groupBy(by, "days").agg(F.count_if("closed").alias("n_closed"), F.count(F.lit(1)).alias("n_ended"))
    at_risk = F.sum("n_ended").over(Window.partitionBy(by).orderBy(F.desc("days")))
    staying = F.collect_list(1 - F.col("n_closed") / F.col("n_at_risk")).over(Window.partitionBy(by).orderBy("days"))
    rows = ends.withColumn("n_at_risk", at_risk).where("n_closed > 0")
    return rows.select(by, "days", "n_at_risk", "n_closed", F.aggregate(staying, F.lit(1.0), lambda a, b: a * b).alias("survival"))


def account_survival_by_tier(spark: SparkSession, root: str, since: str = "2025-01-01 00:00:00", end: str = "2026-07-01 00:00:00") -> DataFrame:
    """Share of accounts still open after each number of days, per tier at opening.

    Counted are accounts opened after ``since`` and before ``end``, each from its first I to the first D
    after it; those still open at ``end`` count until then.
    """
    changes = Tables(spark, root).account_changes.select("account_id", "change_id", "changed_at", "op", "tier")
    place = F.struct("changed_at", "change_id")
    opened = (
        changes.where("op = 'I'")
        .groupBy("account_id")
        .agg(F.min(F.struct("changed_at", "change_id", "tier")).alias("first"))
        .select("account_id", F.struct("first.changed_at", "first.change_id").alias("opening"), norm_lower("first.tier").alias("tier"))
    )
    since_at, end_at = (F.to_timestamp_ntz(F.lit(t)) for t in (since, end))
    counted = opened.where((F.col("opening.changed_at") > since_at) & (F.col("opening.changed_at") < end_at))
    closings = changes.where("op = 'D'").select("account_id", place.alias("closing"))
    first_closing = F.min(F.when(F.col("closing") > F.col("opening"), F.col("closing.changed_at")))
    lives = counted.join(closings, "account_id", "left").groupBy("account_id", "tier", "opening").agg(first_closing.alias("closed_at"))
    closed = F.coalesce(F.col("closed_at") < end_at, F.lit(False))

    def seconds(time: Column) -> Column:
        return F.unix_micros(time.cast("timestamp"))

    days = F.floor((seconds(F.when(closed, F.col("closed_at")).otherwise(end_at)) - seconds(F.col("opening.changed_at"))) / F.lit(86_400_000_000))
    return survival(lives.select("tier", days.cast("int").alias("days"), closed.alias("closed")), "tier")


ACCOUNT_SURVIVAL_BY_TIER_SQL = """
WITH c AS (SELECT DISTINCT account_id, change_id, changed_at, op, lower(trim(tier)) AS tier FROM account_changes),
o AS (SELECT * FROM c WHERE op = 'I' QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at, change_id) = 1),
l AS (SELECT o.account_id, o.tier, o.changed_at AS opened, MIN(d.changed_at) AS closed FROM o
      LEFT JOIN c d ON d.account_id = o.account_id AND d.op = 'D' AND (d.changed_at, d.change_id) > (o.changed_at, o.change_id)
      WHERE o.changed_at > TIMESTAMP '2025-01-01' AND o.changed_at < TIMESTAMP '2026-07-01' GROUP BY ALL),
t AS (SELECT tier, coalesce(closed < TIMESTAMP '2026-07-01', false) AS shut,
             CAST(floor(epoch(CASE WHEN closed < TIMESTAMP '2026-07-01' THEN closed ELSE TIMESTAMP '2026-07-01' END - opened) / 86400) AS INTEGER) AS days FROM l),
k AS (SELECT a.tier, a.days, (SELECT COUNT(*) FROM t b WHERE b.tier IS NOT DISTINCT FROM a.tier AND b.days >= a.days) AS at_risk,
             COUNT(*) AS shut FROM t a WHERE shut GROUP BY a.tier, a.days)
SELECT tier, days, at_risk, shut, product(1 - shut / at_risk) OVER (PARTITION BY tier ORDER BY days) FROM k
"""


def customer_cash_flow_forecast(spark: SparkSession, root: str, as_of: str = "2026-06-20", shortest: int = 25, longest: int = 35, least: int = 3) -> DataFrame:
    """Expected end-of-month balance: the latest one, and payments that recur monthly and are still due.

    A series is a run of ``least`` payments or more with one party, each ``shortest`` to ``longest`` days after
    the one before. Its next payment is due a month after its last and as large.
    """
    today = F.lit(as_of).cast("date")
    columns = ["account_id", "merchant_id", "booked_at", "amount", "currency", "status"]
    core = clean_ledger(spark, root, ["entry_id", *columns]).select(*columns, F.lit(None).cast("string").alias("counterparty"))
    booked = core.unionByName(hub_entries(spark, root, [*columns, "counterparty"])).where((F.col("status") == "booked") & is_eur())
    party = F.coalesce(F.concat(F.lit("m"), F.col("merchant_id").cast("string")), F.concat(F.lit("c"), F.upper(F.replace("counterparty", F.lit(" "), F.lit("")))))
    key = ["account_id", "party", "incoming"]
    payments = (
        booked.select("account_id", party.alias("party"), (F.col("amount") > 0).alias("incoming"), F.to_date("booked_at").alias("day"), "amount")
        .where(F.col("party").isNotNull() & (F.col("amount") != 0) & (F.col("day") <= today))
        .groupBy(*key, "day")
        .agg(F.abs(F.sum("amount")).alias("size"))
    )
    in_order = Window.partitionBy(*key).orderBy("day")
    step = F.datediff("day", F.lag("day").over(in_order))
    runs = payments.withColumn("opens", F.when(step.between(shortest, longest), 0).otherwise(1)).withColumn("run", F.sum("opens").over(in_order))
    series = runs.groupBy(*key, "run").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("day", "size")).alias("last"))
    due = F.add_months("last.day", 1)
    coming = series.where((F.col("n") >= least) & (due > today) & (due <= F.last_day(today))).groupBy("account_id")
    expected = coming.agg(F.sum(F.when(F.col("incoming"), F.col("last.size"))).alias("in"), F.sum(F.when(~F.col("incoming"), F.col("last.size"))).alias("out"))
    snapshots = Tables(spark, root).balance_snapshots.where(F.col("snapshot_date") <= today)
    latest = snapshots.groupBy("account_id").agg(F.max(F.struct("snapshot_date", "balance")).alias("latest"))
    moves = [F.coalesce(name, F.lit(0)).cast(MONEY) for name in ("in", "out")]
    return latest.join(expected, "account_id", "left").select(
        "account_id",
        F.col("latest.balance").alias("balance"),
        moves[0].alias("expected_in"),
        moves[1].alias("expected_out"),
        (F.col("latest.balance") + moves[0] - moves[1]).cast(MONEY).alias("expected_balance"),
    )


CUSTOMER_CASH_FLOW_FORECAST_SQL = "WITH " + ALL_ENTRIES_CTE + """,
e AS (SELECT account_id, 'm' || merchant_id AS party, booked_at, amount FROM clean WHERE status = 'booked' AND upper(trim(currency)) = 'EUR'
      UNION ALL SELECT account_id, coalesce('m' || merchant_id, 'c' || upper(replace(counterparty, ' ', ''))), booked_at, amount
      FROM hub WHERE status = 'booked' AND upper(trim(currency)) = 'EUR'),
p AS (SELECT account_id, party, amount > 0 AS incoming, CAST(booked_at AS DATE) AS day, abs(SUM(amount)) AS size FROM e
      WHERE party IS NOT NULL AND amount <> 0 AND booked_at < TIMESTAMP '2026-06-21' GROUP BY ALL),
s AS (SELECT *, CASE WHEN day - LAG(day) OVER w BETWEEN 25 AND 35 THEN 0 ELSE 1 END AS opens FROM p
      WINDOW w AS (PARTITION BY account_id, party, incoming ORDER BY day)),
r AS (SELECT *, SUM(opens) OVER (PARTITION BY account_id, party, incoming ORDER BY day) AS run FROM s),
d AS (SELECT account_id, incoming, arg_max(size, day) AS size, MAX(day) + INTERVAL 1 MONTH AS due FROM r
      GROUP BY account_id, party, incoming, run HAVING COUNT(*) >= 3),
x AS (SELECT account_id, SUM(size) FILTER (WHERE incoming) AS i, SUM(size) FILTER (WHERE NOT incoming) AS o FROM d
      WHERE due > DATE '2026-06-20' AND due < DATE '2026-07-01' GROUP BY account_id),
b AS (SELECT account_id, arg_max(balance, (snapshot_date, balance)) AS balance FROM balance_snapshots WHERE snapshot_date <= DATE '2026-06-20' GROUP BY ALL)
SELECT account_id, balance, coalesce(i, 0), coalesce(o, 0), balance + coalesce(i, 0) - coalesce(o, 0) FROM b LEFT JOIN x USING (account_id)
"""
