"""Fraud watch over the core ledger and the payment hub, and the case list that brings its alerts together."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import channel, is_card, is_eur
from tessera.operators.groups import apply_per_group
from tessera.operators.latest import pick_per_key
from tessera.operators.ranking import bucketed_next, bucketed_previous, bucketed_running
from tessera.plans.accounts import current_accounts
from tessera.plans.app import impossible_travel_logins
from tessera.plans.ledger import CLEAN_LEDGER_CTE, booked_entries, clean_ledger
from tessera.plans.monitoring import transfer_pass_through
from tessera.session import cut_lineage, scratch_path
from tessera.sources.tables import Tables

DAY_SECONDS = 86_400
SECOND = 1_000_000  # times are counted in microseconds


def hub_entries(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Payment-hub entries, each as last received."""
    raw = Tables(spark, root).payment_hub_entries.select("hub_entry_id", "received_at", *columns)
    return pick_per_key(raw, ["hub_entry_id"], ["received_at"]).select(*columns)


def all_entries(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Entries of the clean ledger and the payment hub together."""
    return clean_ledger(spark, root, ["entry_id", *columns]).select(*columns).unionByName(hub_entries(spark, root, columns))


def micros(time: str | Column) -> Column:
    return F.unix_micros((F.col(time) if isinstance(time, str) else time).cast("timestamp"))


def _island(df: DataFrame, by: str, time: str, gap: int, name: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Number the runs of rows in which each comes at most ``gap`` microseconds after the one before.

    Times are long counts. Rows are put in order per key and 30 days, so a busy key is spread out. ``df`` is
    read several times and therefore stored first.
    """
    df = cut_lineage(df)
    bucket = F.floor(F.col(time) / (30 * DAY_SECONDS * SECOND))
    before = bucketed_previous(df, [by], bucket, [time, *tiebreak], [])
    starts = before.withColumn("_start", F.coalesce(F.col(time) - F.col(f"_prev.{time}") > gap, F.lit(True)).cast("int"))
    return bucketed_running(starts, [by], bucket, [time, *tiebreak], "_start").withColumnRenamed("_cum", name).drop("_prev", "_start", "_seq")


def bursts(visits: DataFrame, minutes: int, accounts: int) -> DataFrame:
    """Stretches in which a merchant sees ``accounts`` accounts or more within ``minutes``.

    ``visits`` has ``merchant_id``, ``account_id``, ``t`` (microseconds) and ``amount``. An account
    counts from an entry until its next one or until ``minutes`` have passed, so the number of accounts
    at any time is a running sum of arrivals and departures, and no merchant is joined with itself.
    """
    visits = cut_lineage(visits)  # few beside all entries, and read several times
    span = minutes * 60 * SECOND
    hour = F.floor(F.col("t") / (3_600 * SECOND))
    times = visits.select("merchant_id", "account_id", "t").distinct()
    held = bucketed_next(times, ["merchant_id", "account_id"], hour, ["t"], [])
    leaves = F.least(F.col("t") + span, F.coalesce(F.col("_next.t"), F.col("t") + span))
    changes = held.select("merchant_id", F.explode(F.array(F.struct("t", F.lit(1).alias("d")), F.struct(leaves.alias("t"), F.lit(-1).alias("d")))).alias("c"))
    steps = cut_lineage(changes.groupBy("merchant_id", F.col("c.t").alias("t")).agg(F.sum("c.d").alias("d"), F.max("c.d").alias("came")))
    present = bucketed_running(steps, ["merchant_id"], hour, ["t"], "d")
    alerts = present.where((F.col("came") > 0) & (F.col("_cum") >= accounts)).select("merchant_id", "t", F.col("_cum").alias("accounts"))
    # Two windows share an entry exactly when the second alert comes before the first window's length has passed.
    runs = _island(alerts, "merchant_id", "t", span - 1, "burst").groupBy("merchant_id", "burst").agg(
        (F.min("t") - span).alias("after"), F.max("t").alias("until"), F.max("accounts").alias("peak_accounts")
    )
    hours = F.sequence(F.floor(F.col("after") / (3_600 * SECOND)), F.floor(F.col("until") / (3_600 * SECOND)))
    inside = visits.withColumn("hour", hour).join(runs.withColumn("hour", F.explode(hours)), ["merchant_id", "hour"])
    return inside.where("t > after AND t <= until")


def card_testing_entries(spark: SparkSession, root: str, largest: str = "5.00", minutes: int = 10, accounts: int = 10) -> DataFrame:
    """Small online card entries that belong to a burst, with the burst they are in."""
    entries = all_entries(spark, root, ["account_id", "merchant_id", "booked_at", "amount", "currency", "channel"])
    small = F.col("amount").between(-Decimal(largest), Decimal(0)) & (F.col("amount") < 0)
    online = entries.where((channel() == "card_online") & is_eur() & F.col("merchant_id").isNotNull() & small)
    return bursts(online.select("merchant_id", "account_id", micros("booked_at").alias("t"), "booked_at", "amount"), minutes, accounts)


def card_testing_bursts(spark: SparkSession, root: str, largest: str = "5.00", minutes: int = 10, accounts: int = 10) -> DataFrame:
    """Bursts of small online card entries from many accounts at one merchant, as when stolen card numbers are tried."""
    return (
        card_testing_entries(spark, root, largest, minutes, accounts)
        .groupBy("merchant_id", "burst")
        .agg(
            F.min("booked_at").alias("started_at"),
            F.max("booked_at").alias("ended_at"),
            F.count(F.lit(1)).alias("n_entries"),
            F.count_distinct("account_id").alias("n_accounts"),
            (-F.sum("amount")).cast("decimal(18,2)").alias("total_amount"),
            F.max("peak_accounts").alias("peak_accounts"),
        )
        .drop("burst")
    )


ALL_ENTRIES_CTE = CLEAN_LEDGER_CTE + """,
hub AS (SELECT * FROM payment_hub_entries QUALIFY ROW_NUMBER() OVER (PARTITION BY hub_entry_id ORDER BY received_at DESC) = 1),
entries AS (SELECT row_number() OVER () AS k, * FROM (
  SELECT account_id, merchant_id, booked_at, amount, currency, channel, status FROM clean
  UNION ALL SELECT account_id, merchant_id, booked_at, amount, currency, channel, status FROM hub))
"""

CARD_TESTING_BURSTS_SQL = "WITH " + ALL_ENTRIES_CTE + """,
e AS (SELECT * FROM entries WHERE lower(trim(channel)) = 'card_online' AND upper(trim(currency)) = 'EUR'
      AND merchant_id IS NOT NULL AND amount >= -5 AND amount < 0),
windows AS (SELECT a.merchant_id, a.booked_at AS t, COUNT(DISTINCT b.account_id) AS n
  FROM (SELECT DISTINCT merchant_id, booked_at FROM e) a
  JOIN e b ON b.merchant_id = a.merchant_id AND b.booked_at > a.booked_at - INTERVAL 10 MINUTE AND b.booked_at <= a.booked_at
  GROUP BY ALL HAVING n >= 10),
marked AS (SELECT *, CASE WHEN t - LAG(t) OVER (PARTITION BY merchant_id ORDER BY t) < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS s FROM windows),
runs AS (SELECT merchant_id, burst, MIN(t) - INTERVAL 10 MINUTE AS lo, MAX(t) AS hi, MAX(n) AS peak
  FROM (SELECT *, SUM(s) OVER (PARTITION BY merchant_id ORDER BY t) AS burst FROM marked) GROUP BY ALL)
SELECT e.merchant_id, MIN(booked_at), MAX(booked_at), COUNT(*), COUNT(DISTINCT account_id), CAST(-SUM(amount) AS DECIMAL(18,2)), MAX(peak)
FROM e JOIN runs r ON r.merchant_id = e.merchant_id AND booked_at > lo AND booked_at <= hi GROUP BY e.merchant_id, burst
"""


def dormant_reactivation_watch(spark: SparkSession, root: str, silent_days: int = 90, new_days: int = 7, times: int = 5, least: int = 3) -> DataFrame:
    """Accounts that wake up after ``silent_days`` with an entry ``times`` their usual size within ``new_days``."""
    columns = ["account_id", "booked_at", "amount", "currency"]
    booked = all_entries(spark, root, [*columns, "status"]).where("status = 'booked'").select(*columns)
    days = booked.select("account_id", "booked_at").distinct()
    waking = (
        bucketed_previous(days, ["account_id"], F.trunc("booked_at", "month"), ["booked_at"], [])
        .where(F.col("_prev.booked_at") < F.col("booked_at") - F.expr(f"INTERVAL {int(silent_days)} DAYS"))
        .select("account_id", F.col("_prev.booked_at").alias("last_before_at"), F.col("booked_at").alias("started_at"))
    )
    cents = (F.abs("amount") * 100).cast("long")
    measured = booked.where(is_eur() & (F.col("amount") != 0)).select("account_id", "booked_at", cents.alias("cents"))
    ends = F.col("started_at") + F.expr(f"INTERVAL {int(new_days)} DAYS")
    near = measured.join(waking, "account_id").where(F.col("booked_at") < ends)
    is_new = F.col("booked_at") >= F.col("started_at")
    # Equal sizes are counted first, so the median is taken over few rows however many entries an account has.
    sizes = near.groupBy("account_id", "last_before_at", "started_at", is_new.alias("is_new"), "cents").agg(F.count(F.lit(1)).alias("n"))
    old = F.when(~F.col("is_new"), F.col("cents"))
    n_old = F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("n"))), F.lit(0))
    found = sizes.groupBy("account_id", "last_before_at", "started_at").agg(
        F.sort_array(F.collect_list(F.when(old.isNotNull(), F.struct("cents", "n")))).alias("old"),
        n_old.alias("n_old"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("n"))), F.lit(0)).alias("n_new"),
        F.max(F.when(F.col("is_new"), F.col("cents"))).alias("largest"),
    )
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("long").alias("cents"))
    middle = F.floor((F.col("n_old") + 1) / 2)

    def step(state: Column, size: Column) -> Column:
        seen = state["seen"] + size["n"]
        return F.struct(seen.alias("seen"), F.when((state["seen"] < middle) & (seen >= middle), size["cents"]).otherwise(state["cents"]).alias("cents"))

    money = "decimal(18,2)"
    usual = F.aggregate("old", start, step)["cents"]
    return found.withColumn("usual", usual).where((F.col("n_old") >= least) & (F.col("largest") >= times * F.col("usual"))).select(
        "account_id",
        "last_before_at",
        "started_at",
        (F.col("usual").cast("decimal(20,0)") / 100).cast(money).alias("usual_size"),
        "n_new",
        (F.col("largest").cast("decimal(20,0)") / 100).cast(money).alias("largest_new"),
    )


DORMANT_REACTIVATION_WATCH_SQL = "WITH " + ALL_ENTRIES_CTE + """,
b AS (SELECT *, upper(trim(currency)) = 'EUR' AND amount <> 0 AS measured, abs(amount) AS size FROM entries WHERE status = 'booked'),
w AS (SELECT account_id, last_before_at, booked_at AS started_at FROM (
        SELECT account_id, booked_at, LAG(booked_at) OVER (PARTITION BY account_id ORDER BY booked_at) AS last_before_at
        FROM (SELECT DISTINCT account_id, booked_at FROM b)) WHERE last_before_at < booked_at - INTERVAL 90 DAY)
SELECT account_id, last_before_at, started_at, quantile_disc(size, 0.5) FILTER (WHERE booked_at < started_at) AS usual,
       COUNT(*) FILTER (WHERE booked_at >= started_at) AS n_new, MAX(size) FILTER (WHERE booked_at >= started_at) AS largest
FROM w JOIN b USING (account_id) WHERE measured AND booked_at < started_at + INTERVAL 7 DAY
GROUP BY ALL HAVING COUNT(*) FILTER (WHERE booked_at < started_at) >= 3 AND largest >= 5 * usual
"""


def day_limit(limit: int, seconds: int = DAY_SECONDS):
    """Rule that accepts an entry when it and those accepted in the last ``seconds`` stay within ``limit``.

    Takes (microseconds, cents) in order and gives (cents used before, accepted) for each.
    """

    def decide(entries: Iterator[tuple[int, int]]) -> Iterator[tuple[int, bool]]:
        accepted: deque[tuple[int, int]] = deque()
        used = 0
        for time, size in entries:
            while accepted and accepted[0][0] <= time - seconds * SECOND:
                used -= accepted.popleft()[1]
            fits = used + size <= limit
            yield used, fits
            if fits:
                accepted.append((time, size))
                used += size

    return decide


def card_limit_replay(spark: SparkSession, root: str, limit: str = "200.00") -> DataFrame:
    """What a card limit per 24 hours would have declined, each decision depending on those before it."""
    cards = booked_entries(spark, root, ["entry_id", "account_id", "booked_at", "amount", "currency", "channel"]).where(is_card() & is_eur() & (F.col("amount") < 0))
    sized = cards.select(
        "entry_id", "account_id", "booked_at", (-F.col("amount")).cast("decimal(18,2)").alias("size"),
        micros("booked_at").alias("t"), (-F.col("amount") * 100).cast("long").alias("cents"),
    )
    rule = day_limit(int(Decimal(limit) * 100))
    decided = apply_per_group(sized, ["account_id"], ["t", "entry_id"], ["t", "cents"], rule, "used long, accepted boolean")
    used = (F.col("used").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return decided.select("entry_id", "account_id", "booked_at", "size", used.alias("used_before"), "accepted")


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """``account_id``, ``at`` and ``kind`` of every alert."""

    def alerts(df: DataFrame, at: str, kind: str) -> DataFrame:
        return df.select("account_id", F.col(at).alias("at"), F.lit(kind).alias("kind"))

    tested = card_testing_entries(spark, root).groupBy("merchant_id", "burst", "account_id").agg(F.min("booked_at").alias("booked_at"))
    return (
        alerts(transfer_pass_through(spark, root).where("alert"), "booked_at", "pass_through")
        .unionByName(alerts(dormant_reactivation_watch(spark, root), "started_at", "reactivation"))
        .unionByName(alerts(tested, "booked_at", "card_testing"))
        .unionByName(alerts(impossible_travel_logins(spark, root), "event_time", "travel"))
    )


def cases_of(alerts: DataFrame, accounts: DataFrame, quiet_days: int = 7) -> DataFrame:
    """One case per account and run of alerts that follow each other within ``quiet_days``."""
    times = alerts.groupBy("account_id", "at").agg(F.count(F.lit(1)).alias("n"), F.collect_set("kind").alias("kinds")).withColumn("t", micros("at"))
    cases = _island(times, "account_id", "t", quiet_days * DAY_SECONDS * SECOND, "case").groupBy("account_id", "case").agg(
        F.min("at").alias("opened_at"),
        F.max("at").alias("last_alert_at"),
        F.sum("n").alias("n_alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"),
    )
    return cases.drop("case").join(accounts.select("account_id", "status", "branch_code"), "account_id", "left")


def write_fraud_cases(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the case list to ``path``, replacing it, and return it as stored. A rerun adds no case."""
    cases = cases_of(fraud_alerts(spark, root), current_accounts(spark, root, ["status", "branch_code"]))
    cases.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fraud_case_queue(spark: SparkSession, root: str) -> DataFrame:
    """One case for each account and run of alerts, read back from the stored case list."""
    return write_fraud_cases(spark, root, scratch_path(spark, "fraud-cases"))
