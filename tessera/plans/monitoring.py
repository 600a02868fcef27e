"""Jobs that watch the bank's data and its customers' payments: chargebacks, money passed on,
recurring payments, restated months and broken references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.calendar import month_start
from tessera.functions.text import channel, is_card, is_eur, norm_upper
from tessera.operators.ranking import bucketed_running
from tessera.plans.enriched import ENRICHED_CTES, merchant_lookup
from tessera.plans.ledger import CLEAN_LEDGER_CTE, booked_entries, clean_ledger
from tessera.sources.tables import Tables, read_table

TODAY = "2026-07-01"


def _money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("decimal(18,2)")


def merchant_dispute_rate(spark: SparkSession, root: str, min_entries: int = 20) -> DataFrame:
    """Monthly chargeback rate of each merchant and of its category over labelled card entries.

    Rates over fewer than ``min_entries`` entries are withheld; the counts stay.
    """
    t = Tables(spark, root)
    labelled = clean_ledger(spark, root, ["entry_id", "merchant_id", "booked_at", "channel", "disputed"]).where(
        is_card() & F.col("disputed").isNotNull() & F.col("merchant_id").isNotNull()
    )
    per = labelled.groupBy("merchant_id", month_start("booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_labelled"), F.count_if("disputed").alias("n_disputed")
    )
    named = per.join(merchant_lookup(t.merchants, t.mcc_groups).select("merchant_id", "mcc_group"), "merchant_id", "left")
    group = Window.partitionBy("mcc_group", "month")
    summed = named.withColumn("group_labelled", F.sum("n_labelled").over(group)).withColumn("group_disputed", F.sum("n_disputed").over(group))

    def rate(part: str, whole: str) -> Column:
        return F.when(F.col(whole) >= min_entries, F.col(part) / F.col(whole))

    return summed.select(
        "merchant_id", "month", "mcc_group", "n_labelled", "n_disputed", rate("n_disputed", "n_labelled").alias("dispute_rate"),
        "group_labelled", "group_disputed", rate("group_disputed", "group_labelled").alias("group_rate"),
    )


MERCHANT_DISPUTE_RATE_SQL = "WITH " + ENRICHED_CTES + """,
per AS (
  SELECT c.merchant_id, CAST(date_trunc('month', c.booked_at) AS DATE) AS month, e.mcc_group,
         COUNT(*) AS n, COUNT(*) FILTER (WHERE c.disputed) AS d
  FROM clean c JOIN enriched e USING (entry_id)
  WHERE lower(trim(c.channel)) IN ('card_pos', 'card_online') AND c.disputed IS NOT NULL AND c.merchant_id IS NOT NULL
  GROUP BY ALL
),
g AS (SELECT *, SUM(n) OVER w AS gn, SUM(d) OVER w AS gd FROM per WINDOW w AS (PARTITION BY mcc_group, month))
SELECT merchant_id, month, mcc_group, n, d, CASE WHEN n >= 20 THEN d / n END, CAST(gn AS BIGINT), CAST(gd AS BIGINT),
       CASE WHEN gn >= 20 THEN gd / gn END
FROM g
"""


def transfer_pass_through(spark: SparkSession, root: str, hours: int = 48) -> DataFrame:
    """How much of each incoming EUR transfer leaves the account within ``hours``.

    Outflows up to the end of the interval, less those up to its start, are read off one running
    sum per account, which is split by month. A busy account is never joined with itself.
    """
    e = booked_entries(spark, root, ["entry_id", "account_id", "booked_at", "amount", "currency", "channel"]).where(is_eur())
    incoming = e.where((channel() == "transfer") & (F.col("amount") > 0))
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    nothing = F.lit(0).cast("decimal(18,2)")
    bounds = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("booked_at").alias("t")), F.struct(F.lit(1).alias("sign"), (F.col("booked_at") + span).alias("t"))))
    asked = incoming.select("account_id", "entry_id", "booked_at", "amount", bounds.alias("b")).select(
        "account_id", "b.t", F.lit(1).alias("kind"), "entry_id", nothing.alias("out"), F.lit(0).alias("n"), "b.sign", "booked_at", "amount"
    )
    left = e.where(F.col("amount") < 0).select(
        "account_id", F.col("booked_at").alias("t"), F.lit(0).alias("kind"), "entry_id", (-F.col("amount")).cast("decimal(18,2)").alias("out"),
        F.lit(1).alias("n"), F.lit(0).alias("sign"), "booked_at", "amount",
    )
    run = bucketed_running(left.unionByName(asked), ["account_id"], month_start("t"), ["t", "kind", "entry_id", "sign"], "out", also=["n"])
    sums = run.where("kind = 1").groupBy("entry_id", "account_id", "booked_at", "amount").agg(
        F.sum(F.col("sign") * F.col("_cum_n")).cast("long").alias("n_out"), _money(F.sum(F.col("sign") * F.col("_cum"))).alias("out_48h")
    )
    return sums.select(
        "*",
        (F.col("out_48h").cast("double") / F.col("amount").cast("double")).alias("passed_share"),
        (F.col("out_48h") * 10).between(F.col("amount") * 9, F.col("amount") * 11).alias("alert"),
    )


TRANSFER_PASS_THROUGH_SQL = "WITH " + CLEAN_LEDGER_CTE + """,
e AS (SELECT * FROM booked WHERE upper(trim(currency)) = 'EUR')
SELECT i.entry_id, i.account_id, i.booked_at, i.amount, COUNT(o.entry_id), CAST(COALESCE(-SUM(o.amount), 0) AS DECIMAL(18,2)) AS out_48h,
       CAST(COALESCE(-SUM(o.amount), 0) AS DOUBLE) / CAST(i.amount AS DOUBLE),
       COALESCE(-SUM(o.amount), 0) * 10 BETWEEN i.amount * 9 AND i.amount * 11
FROM e i LEFT JOIN e o ON o.account_id = i.account_id AND o.amount < 0 AND o.booked_at > i.booked_at AND o.booked_at <= i.booked_at + INTERVAL 48 HOUR
WHERE lower(trim(i.channel)) = 'transfer' AND i.amount > 0
GROUP BY i.entry_id, i.account_id, i.booked_at, i.amount
"""


def recurring_payments(spark: SparkSession, root: str, as_of: str = TODAY, shortest: int = 25, longest: int = 35, least: int = 3) -> DataFrame:
    """Series of payments to one merchant that follow each other after ``shortest`` to ``longest`` days.

    Entries of one day count as one payment, so a window holds at most one row per day.
    """
    key = ["account_id", "merchant_id", "currency"]
    spent = booked_entries(spark, root, ["entry_id", "account_id", "merchant_id", "booked_at", "amount", "currency"]).where(
        F.col("merchant_id").isNotNull() & (F.col("amount") < 0)
    )
    payments = spent.groupBy("account_id", "merchant_id", norm_upper("currency").alias("currency"), F.to_date("booked_at").alias("day")).agg(
        _money(-F.sum("amount")).alias("size")
    )
    in_order = Window.partitionBy(*key).orderBy("day")
    step = F.datediff("day", F.lag("day").over(in_order))
    series = payments.withColumn("opens", F.when(step.between(shortest, longest), 0).otherwise(1)).withColumn("series", F.sum("opens").over(in_order))
    return (
        series.groupBy(*key, "series")
        .agg(
            F.min("day").alias("first_on"),
            F.max("day").alias("last_on"),
            F.count(F.lit(1)).cast("int").alias("n_payments"),
            F.min("size").alias("min_size"),
            F.max("size").alias("max_size"),
            _money(F.sum("size")).alias("total_size"),
        )
        .where(F.col("n_payments") >= least)
        .drop("series")
        .withColumn("is_current", F.datediff(F.lit(as_of).cast("date"), "last_on") <= longest)
    )


RECURRING_PAYMENTS_SQL = "WITH " + CLEAN_LEDGER_CTE + """,
p AS (SELECT account_id, merchant_id, upper(trim(currency)) AS currency, CAST(booked_at AS DATE) AS day, -SUM(amount) AS size
      FROM booked WHERE merchant_id IS NOT NULL AND amount < 0 GROUP BY ALL),
s AS (SELECT *, CASE WHEN day - LAG(day) OVER w BETWEEN 25 AND 35 THEN 0 ELSE 1 END AS opens FROM p
      WINDOW w AS (PARTITION BY account_id, merchant_id, currency ORDER BY day)),
n AS (SELECT *, SUM(opens) OVER (PARTITION BY account_id, merchant_id, currency ORDER BY day) AS series FROM s)
SELECT account_id, merchant_id, currency, MIN(day), MAX(day), CAST(COUNT(*) AS INTEGER), MIN(size), MAX(size), SUM(size),
       DATE '2026-07-01' - MAX(day) <= 35
FROM n GROUP BY account_id, merchant_id, currency, series HAVING COUNT(*) >= 3
"""


def month_close_restatements(spark: SparkSession, root: str, close_day: int = 4) -> DataFrame:
    """Booked totals of each month as known when it closed, beside those known now.

    For each entry and month that one of its versions is booked in, the latest version before the
    close and the latest of all are picked in one aggregation.
    """
    order = ["ingested_at", "source_file", "line_no"]
    raw = Tables(spark, root).ledger_entries.select("entry_id", *order, "booked_at", "status", "amount", norm_upper("currency").alias("currency"))
    version = F.struct(*order, month_start("booked_at").alias("month"), "status", "amount", "currency")
    months = raw.select("entry_id", month_start("booked_at").alias("of_month")).distinct()
    closed_at = F.add_months("of_month", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {close_day - 1} DAYS")
    views = raw.join(months, "entry_id").groupBy("entry_id", "of_month").agg(
        F.max(F.when(F.col("ingested_at") < closed_at, version)).alias("then"), F.max(version).alias("now")
    )

    def counted(view: str) -> Column:
        return F.coalesce((F.col(f"{view}.status") == "booked") & (F.col(f"{view}.month") == F.col("of_month")), F.lit(False))

    def part(view: str, late: Column) -> Column:
        return F.struct(F.lit(view).alias("view"), late.alias("late"), F.col(f"{view}.currency").alias("currency"), F.col(f"{view}.amount").alias("amount"), counted(view).alias("counts"))

    parts = views.select("of_month", F.explode(F.array(part("then", F.lit(False)), part("now", F.col("then").isNull()))).alias("p")).where("p.counts")

    def count_and_sum(name: str, amount: str, which: Column) -> list[Column]:
        return [F.count_if(which).alias(name), _money(F.sum(F.when(which, F.col("p.amount")))).alias(amount)]

    now = F.col("p.view") == "now"
    sums = parts.groupBy(F.col("of_month").alias("month"), F.col("p.currency").alias("currency")).agg(
        *count_and_sum("n_closed", "closed_amount", ~now), *count_and_sum("n_final", "final_amount", now), *count_and_sum("n_late", "late_amount", now & F.col("p.late"))
    )
    return sums.withColumn("corrected_amount", _money(F.col("final_amount") - F.col("closed_amount") - F.col("late_amount")))


MONTH_CLOSE_RESTATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT entry_id, ingested_at, source_file, line_no, booked_at, status, amount, upper(trim(currency)) AS currency,
                  date_trunc('month', booked_at) AS month FROM ledger_entries),
m AS (SELECT DISTINCT month, CAST(month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP) AS closed_at FROM r),
c AS (SELECT m.month AS of_month, r.* FROM m JOIN r ON r.ingested_at < m.closed_at
      QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month, entry_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1),
f AS (SELECT month AS of_month, * FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1),
late AS (SELECT entry_id, MIN(ingested_at) AS first_at FROM r GROUP BY entry_id),
v AS (
  SELECT of_month, currency, 1 AS nc, amount AS ac, 0 AS nf, 0 AS af, 0 AS nl, 0 AS al FROM c WHERE status = 'booked' AND month = of_month
  UNION ALL
  SELECT f.of_month, currency, 0, 0, 1, amount, (first_at >= closed_at)::INT, CASE WHEN first_at >= closed_at THEN amount ELSE 0 END
  FROM f JOIN late USING (entry_id) JOIN m ON m.month = f.of_month WHERE status = 'booked'
)
SELECT CAST(of_month AS DATE), currency, SUM(nc)::BIGINT, SUM(ac)::DECIMAL(18,2), SUM(nf)::BIGINT, SUM(af)::DECIMAL(18,2), SUM(nl)::BIGINT,
       SUM(al)::DECIMAL(18,2), (SUM(af) - SUM(ac) - SUM(al))::DECIMAL(18,2)
FROM v GROUP BY of_month, currency
"""

# Child column and the parent column it refers to.
REFERENCES = {
    "ledger_entries.merchant_id": "merchants.merchant_id",
    "ledger_entries.account_id": "account_changes.account_id",
    "app_events.account_id": "account_changes.account_id",
    "balance_snapshots.account_id": "account_changes.account_id",
    "account_changes.branch_code": "branches.branch_code",
    "staff.branch_code": "branches.branch_code",
    "staff.manager_id": "staff.staff_id",
}


def reference_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """For each reference between the tables, the rows and values that point to nothing.

    Child rows are counted by value before the join, which then sees each value once.
    """

    def check(child: str, parent: str) -> DataFrame:
        (child_table, child_column), (parent_table, parent_column) = child.split("."), parent.split(".")
        values = read_table(spark, root, child_table).groupBy(F.col(child_column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        known = read_table(spark, root, parent_table).select(F.col(parent_column).alias("v")).distinct().withColumn("known", F.lit(True))
        orphan = F.col("v").isNotNull() & F.col("known").isNull()
        return values.join(known, "v", "left").agg(
            F.lit(child).alias("child_column"),
            F.lit(parent).alias("parent_column"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("n_orphan_rows"),
            F.count_if(orphan).alias("n_orphan_values"),
        )

    report = None
    for child, parent in REFERENCES.items():
        report = check(child, parent) if report is None else report.unionByName(check(child, parent))
    return report


def _reference_sql(child: str, parent: str) -> str:
    (table, column), (parent_table, parent_column) = child.split("."), parent.split(".")
    orphan = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {parent_column} FROM {parent_table} WHERE {parent_column} IS NOT NULL)"
    return f"""SELECT '{child}', '{parent}', COUNT(*), COUNT(*) FILTER (WHERE {column} IS NULL), COUNT(*) FILTER (WHERE {orphan}),
       COUNT(DISTINCT {column}) FILTER (WHERE {orphan}) FROM {table}"""


REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_reference_sql(*pair) for pair in REFERENCES.items())
