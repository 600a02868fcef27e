"""Spend and activity analytics over the clean ledger.

Conventions: "booked" means status 'booked' in the clean ledger; card entries have a
normalized channel of card_pos or card_online; spend is the negated sum of amounts.
Aggregations run before joins wherever the result allows, so joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.calendar import month_start, month_text, months_between_starts
from tessera.functions.text import CHANNELS, channel, is_card, is_eur

from tessera.operators.ranking import bucketed_running, top_n, trailing_sums
from tessera.plans.enriched import enriched_ledger, merchant_ledger, merchant_lookup
from tessera.plans.ledger import ENTRY_CORE, booked_entries
from tessera.sources.tables import Tables

MONEY = "decimal(18,2)"


def _money(c):
    return c.cast(MONEY)


def account_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running total of booked amounts per account in (booked_at, entry_id) order."""
    b = booked_entries(spark, root, ENTRY_CORE).select("entry_id", "account_id", "booked_at", "amount")
    r = bucketed_running(b, ["account_id"], month_start("booked_at"), ["booked_at", "entry_id"], "amount")
    return r.select(
        "entry_id", "account_id", "booked_at", "amount", F.col("_seq").alias("entry_seq"), _money(F.col("_cum")).alias("running_total")
    )


def running_balance_floored(spark: SparkSession, root: str) -> DataFrame:
    """Running balance that never goes below zero: b_k = max(0, b_(k-1) + amount_k).

    The floored sum has a closed form, b_k = S_k - min(0, min_(j<=k) S_j) with S the
    plain running sum, and the floor applies at entry k exactly when S_k sets a new
    strict minimum below 0. Both are window aggregates, so the rule runs in the JVM and
    splits hot accounts by month like the plain running total.
    """
    b = booked_entries(spark, root, ENTRY_CORE).where(is_eur()).select("entry_id", "account_id", "booked_at", "amount")
    month = month_start("booked_at")
    order = ["booked_at", "entry_id"]
    r = bucketed_running(b, ["account_id"], month, order, "amount", with_min=True)
    r = r.select(
        "entry_id", "account_id", "booked_at", "amount",
        (F.col("_cum") - F.col("_cummin")).alias("floored_balance"),
        (F.col("_cum") < F.col("_prevmin")).cast("long").alias("_hit"),
    )
    hits = bucketed_running(r, ["account_id"], month, order, "_hit")
    return hits.select(
        "entry_id", "account_id", "booked_at", "amount",
        _money(F.col("floored_balance")).alias("floored_balance"),
        F.col("_cum").cast("long").alias("floor_hits"),
    )


def rolling_30day_spend(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per card entry, the account's card spend over the trailing ``days`` of booking
    time (the interval (t - days, t], entries at the same instant included).

    The trailing sums are computed once per account and instant from entry and expiry
    changes (see :func:`trailing_sums`), split by month, then joined back to the entries
    on (account, instant), so an account with a large share of the entries is spread
    over many tasks rather than sorted in one.
    """
    b = booked_entries(spark, root, ENTRY_CORE).where(is_card() & (F.col("currency") == "EUR"))
    sums = trailing_sums(b, ["account_id"], "booked_at", ["amount"], days * 86_400)
    e = b.select("entry_id", "account_id", "booked_at", F.unix_micros(F.col("booked_at").cast("timestamp")).alias("_t"))
    return e.join(sums, ["account_id", "_t"], "left").select(
        "entry_id",
        "account_id",
        "booked_at",
        _money(-F.col("_sum_amount")).alias("spend_30d"),
        F.col("_n").alias("n_30d"),
    )


def first_last_entry_per_account(spark: SparkSession, root: str) -> DataFrame:
    """First and last booked entry per account, in one grouped pass."""
    b = booked_entries(spark, root, ENTRY_CORE)
    key = F.struct("booked_at", "entry_id", "amount")
    g = b.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_entries"), F.min(key).alias("f"), F.max(key).alias("l"))
    return g.select(
        "account_id",
        "n_entries",
        F.col("f.entry_id").alias("first_entry_id"),
        F.col("f.booked_at").alias("first_booked_at"),
        F.col("f.amount").alias("first_amount"),
        F.col("l.entry_id").alias("last_entry_id"),
        F.col("l.booked_at").alias("last_booked_at"),
        F.col("l.amount").alias("last_amount"),
    )


def mode_channel_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Most used normalized channel per account; ties go to the alphabetically first."""
    b = booked_entries(spark, root, ENTRY_CORE).where(F.col("channel").isNotNull())
    per = b.groupBy("account_id", channel().alias("c")).agg(F.count(F.lit(1)).alias("n"))
    g = per.groupBy("account_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("c"))).alias("top"),
        F.sum("n").alias("n_entries"),
        F.count(F.lit(1)).alias("n_channels"),
    )
    return g.select(
        "account_id",
        F.col("top.c").alias("top_channel"),
        (-F.col("top.neg")).alias("n_top"),
        "n_entries",
        "n_channels",
    )


def amount_histogram(spark: SparkSession, root: str, lo: int = 0, hi: int = 500, bins: int = 50) -> DataFrame:
    """Equal-width histogram of EUR debit sizes, bin 0 below ``lo``, bin ``bins+1`` from ``hi``.

    Counting is one grouped pass; the ``bins + 2`` bin rows come from ``spark.range`` so
    empty bins appear with 0.
    """
    width = (hi - lo) / bins
    x = -F.col("amount")
    b = booked_entries(spark, root, ENTRY_CORE).where(is_eur() & (F.col("amount") < 0))
    bin_of = (
        F.when(x < lo, 0).when(x >= hi, bins + 1).otherwise(F.floor((x - lo) / F.lit(width)).cast("int") + 1)
    )
    counts = b.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(0, bins + 2).select(F.col("id").cast("int").alias("bin"))
    edge_lo = F.when(F.col("bin") == 0, None).otherwise(F.lit(lo) + (F.col("bin") - 1) * F.lit(width))
    edge_hi = F.when(F.col("bin") == bins + 1, None).otherwise(F.lit(lo) + F.col("bin") * F.lit(width))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", _money(edge_lo).alias("bin_lo"), _money(edge_hi).alias("bin_hi"), F.coalesce("n", F.lit(0)).alias("n")
    )


def amount_outliers_zscore(spark: SparkSession, root: str, min_n: int = 10, threshold: float = 4.0) -> DataFrame:
    """Booked EUR entries more than ``threshold`` population standard deviations away
    from their account's mean (accounts with at least ``min_n`` entries)."""
    b = booked_entries(spark, root, ENTRY_CORE).where(is_eur()).select("entry_id", "account_id", "booked_at", "amount")
    stats = b.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.stddev_pop(F.col("amount").cast("double")).alias("sd_amount"),
    ).where((F.col("n") >= min_n) & (F.col("sd_amount") > 0))
    z = (F.col("amount").cast("double") - F.col("mean_amount")) / F.col("sd_amount")
    return (
        b.join(stats, "account_id")
        .withColumn("z", z)
        .where(F.abs("z") > threshold)
        .select("entry_id", "account_id", "booked_at", "amount", "mean_amount", "sd_amount", "z")
    )


def account_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement per account from its first to last active month, gaps included."""
    b = booked_entries(spark, root, ENTRY_CORE).where(is_eur())
    per = b.groupBy("account_id", month_start("booked_at").alias("month")).agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0))).alias("credits"),
        F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(F.lit(0))).alias("debits"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    span = per.groupBy("account_id").agg(F.min("month").alias("m0"), F.max("month").alias("m1"))
    months = span.select("account_id", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(per, ["account_id", "month"], "left").select(
        "account_id",
        "month",
        _money(F.coalesce("credits", F.lit(0))).alias("credits"),
        _money(F.coalesce("debits", F.lit(0))).alias("debits"),
        F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
    )
    upto = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("credits") + F.col("debits")).over(upto)
    return full.select(
        "account_id",
        "month",
        _money(closing - F.col("credits") - F.col("debits")).alias("opening"),
        "credits",
        "debits",
        _money(closing).alias("closing"),
        "n_entries",
    )


def account_channel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month, net EUR amount per channel as one column per channel."""
    b = booked_entries(spark, root, ENTRY_CORE).where((F.col("currency") == "EUR") & channel().isin(*CHANNELS))
    p = (
        b.withColumn("c", channel())
        .groupBy("account_id", month_text("booked_at").alias("month"))
        .pivot("c", list(CHANNELS))
        .agg(F.sum("amount"))
    )
    return p.select("account_id", "month", *[_money(F.col(c)).alias(c) for c in CHANNELS])


def merchant_monthly(spark: SparkSession, root: str) -> DataFrame:
    b = booked_entries(spark, root, ENTRY_CORE).where(F.col("merchant_id").isNotNull() & (F.col("currency") == "EUR"))
    s = -F.col("amount")
    return b.groupBy("merchant_id", month_text("booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_distinct("account_id").alias("n_accounts"),
        _money(F.sum(s)).alias("total_spend"),
        F.percentile(s.cast("double"), 0.5).alias("median_spend"),
        _money(F.max(s)).alias("max_spend"),
    )


def merchant_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Entries, distinct accounts, total, exact median and largest spend per merchant and month."""
    return merchant_monthly(spark, root)


def merchant_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend rank per merchant and its move from the previous calendar month."""
    m = merchant_monthly(spark, root).select("merchant_id", "month", "total_spend")
    w = Window.partitionBy("month").orderBy(F.col("total_spend").desc(), "merchant_id")
    ranked = m.withColumn("month_rank", F.row_number().over(w).cast("int"))
    prev = ranked.select(
        "merchant_id",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("month_rank").alias("prev_rank"),
    )
    return ranked.join(prev, ["merchant_id", "month"], "left").select(
        "merchant_id", "month", "total_spend", "month_rank", "prev_rank",
        (F.col("prev_rank") - F.col("month_rank")).cast("int").alias("rank_change"),
    )


def merchant_spend_trend(spark: SparkSession, root: str, origin: str = "2025-01", min_months: int = 6) -> DataFrame:
    """Least-squares line of monthly spend per merchant (x = months since ``origin``)."""
    m = merchant_monthly(spark, root)
    x = months_between_starts(F.to_date(F.concat("month", F.lit("-01"))), F.to_date(F.lit(f"{origin}-01"))).cast("double")
    y = F.col("total_spend").cast("double")
    pts = m.select("merchant_id", x.alias("x"), y.alias("y"))
    g = pts.groupBy("merchant_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("y").alias("_vy"),
    )
    return g.where(F.col("n_months") >= min_months).select(
        "merchant_id", "n_months", "slope", "intercept", F.when(F.col("_vy") == 0, None).otherwise(F.col("_r2")).alias("r2")
    )


def merchant_pareto_abc(spark: SparkSession, root: str) -> DataFrame:
    """A/B/C class by cumulative share of total card spend.

    Spend is aggregated per merchant first. The cumulative spend in (spend desc,
    merchant_id) order is a running sum over log-scale spend buckets (descending
    spend means ascending bucket), each bucket adding the spend of all larger ones, so
    no single task sorts every merchant; the total is a scalar subquery.
    """
    b = booked_entries(spark, root, ENTRY_CORE).where(F.col("merchant_id").isNotNull() & is_eur() & (F.col("amount") < 0))
    per = b.groupBy("merchant_id").agg(_money(-F.sum("amount")).alias("spend"))
    total = per.select(F.sum("spend")).scalar()
    bucket = -F.floor(F.log2(F.lit(1.0) + F.col("spend").cast("double")) * F.lit(8))
    run = bucketed_running(per, [], bucket, [F.col("spend").desc(), F.col("merchant_id")], "spend")
    cum = F.col("_cum")
    r = run.select(
        "merchant_id",
        "spend",
        F.col("_seq").cast("int").alias("spend_rank"),
        (cum.cast("double") / total.cast("double")).alias("cum_share"),
        ((cum - F.col("spend")).cast("double") / total.cast("double")).alias("prev_share"),
    )
    cls = F.when(F.col("prev_share") < 0.8, "A").when(F.col("prev_share") < 0.95, "B").otherwise("C")
    return r.select("merchant_id", "spend", "spend_rank", "cum_share", cls.alias("abc_class"))


def category_spend_share(spark: SparkSession, root: str) -> DataFrame:
    """Spend per region and category group with its share of each."""
    e = enriched_ledger(spark, root).where((F.col("status") == "booked") & is_eur() & (F.col("amount") < 0))
    per = e.groupBy("region_name", "mcc_group").agg(F.count(F.lit(1)).alias("n_entries"), _money(-F.sum("amount")).alias("spend"))
    by_region = F.sum("spend").over(Window.partitionBy("region_name"))
    by_group = F.sum("spend").over(Window.partitionBy("mcc_group"))
    return per.select(
        "region_name", "mcc_group", "n_entries", "spend",
        (F.col("spend").cast("double") / by_region.cast("double")).alias("share_of_region"),
        (F.col("spend").cast("double") / by_group.cast("double")).alias("share_of_group"),
    )


def yoy_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly debit spend per region against the same month a year earlier."""
    e = enriched_ledger(spark, root).where((F.col("status") == "booked") & is_eur() & (F.col("amount") < 0))
    per = e.groupBy("region_name", month_start("booked_at").alias("month")).agg(_money(-F.sum("amount")).alias("spend"))
    prev = per.select("region_name", F.add_months("month", 12).alias("month"), F.col("spend").alias("spend_prev_year"))
    a, p = per.alias("a"), prev.alias("p")
    j = a.join(p, [F.col("a.region_name").eqNullSafe(F.col("p.region_name")), F.col("a.month") == F.col("p.month")], "left")
    py = F.col("p.spend_prev_year")
    return j.select(
        F.col("a.region_name").alias("region_name"), F.col("a.month").alias("month"), F.col("a.spend").alias("spend"),
        py.alias("spend_prev_year"),
        F.when(F.coalesce(py, F.lit(0)) == 0, None)
        .otherwise((F.col("a.spend") - py).cast("double") / py.cast("double"))
        .alias("yoy_change"),
    )


def monthly_group_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of card spend per category group."""
    e = merchant_ledger(spark, root).where((F.col("status") == "booked") & (F.col("currency") == "EUR") & is_card())
    per = e.groupBy("mcc_group", month_text("booked_at").alias("month")).agg(_money(-F.sum("amount")).alias("spend"))
    prev = per.select(
        "mcc_group",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("spend").alias("prev_spend"),
    )
    a, p = per.alias("a"), prev.alias("p")
    j = a.join(p, [F.col("a.mcc_group").eqNullSafe(F.col("p.mcc_group")), F.col("a.month") == F.col("p.month")], "left")
    ps = F.col("p.prev_spend")
    change = F.col("a.spend") - ps
    return j.select(
        F.col("a.mcc_group").alias("mcc_group"), F.col("a.month").alias("month"), F.col("a.spend").alias("spend"),
        ps.alias("prev_spend"), _money(change).alias("change"),
        F.when(F.coalesce(ps, F.lit(0)) == 0, None).otherwise(change.cast("double") / ps.cast("double")).alias("pct_change"),
    )


def spend_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Subtotals by (region, branch), region, channel and overall via grouping sets;
    grouping_level has bit 4 for region, 2 for branch, 1 for channel when rolled up."""
    e = enriched_ledger(spark, root).where((F.col("status") == "booked") & (F.col("currency") == "EUR"))
    e = e.select("region_name", "branch_code", channel().alias("channel"), "amount")
    g = e.groupingSets(
        [["region_name", "branch_code"], ["region_name"], ["channel"], []],
        "region_name", "branch_code", "channel",
    ).agg(
        F.grouping_id("region_name", "branch_code", "channel").cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("n_entries"),
        _money(F.sum("amount")).alias("net_amount"),
        _money(-F.sum(F.when(F.col("amount") < 0, F.col("amount")).otherwise(F.lit(0)))).alias("debit_total"),
    )
    return g.select("region_name", "branch_code", "channel", "grouping_level", "n_entries", "net_amount", "debit_total")


def top_merchants_per_group(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` merchants with the highest spend in each category group."""
    e = merchant_ledger(spark, root).where(
        (F.col("status") == "booked") & (F.col("currency") == "EUR") & F.col("merchant_id").isNotNull() & F.col("mcc_group").isNotNull()
    )
    per = e.groupBy("mcc_group", "merchant_id").agg(
        F.first("merchant_name").alias("merchant_name"),
        _money(-F.sum("amount")).alias("total_spend"),
        F.count(F.lit(1)).alias("n_entries"),
    )
    ranked = top_n(per, ["mcc_group"], [F.col("total_spend").desc(), F.col("merchant_id")], n, "merchant_rank")
    return ranked.select("mcc_group", "merchant_rank", "merchant_id", "merchant_name", "total_spend", "n_entries")


def merchant_fee_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Acquiring fees per merchant and month at the fee rate of the narrowest category range."""
    t = Tables(spark, root)
    fees = merchant_lookup(t.merchants, t.mcc_groups).select("merchant_id", "fee_bps")
    b = booked_entries(spark, root, ENTRY_CORE).where(is_card() & is_eur() & (F.col("amount") < 0) & F.col("merchant_id").isNotNull())
    j = b.join(fees, "merchant_id", "left").withColumn("fee_bps", F.coalesce("fee_bps", F.lit(0)))
    fee = F.round(-F.col("amount") * F.col("fee_bps") / F.lit(10000), 2)
    return j.groupBy("merchant_id", month_start("booked_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        _money(-F.sum("amount")).alias("spend"),
        F.first("fee_bps").cast("int").alias("fee_bps"),
        _money(F.sum(fee)).alias("fees"),
    )


def _activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (account, month) pairs with booked activity."""
    return booked_entries(spark, root, ENTRY_CORE).select("account_id", month_start("booked_at").alias("month")).distinct()


def retained_accounts(spark: SparkSession, root: str, month_a: str = "2026-05", month_b: str = "2026-06") -> DataFrame:
    """Accounts active in both months, only the first, or only the second."""
    b = booked_entries(spark, root, ENTRY_CORE).withColumn("m", month_text("booked_at")).where(F.col("m").isin(month_a, month_b))
    g = b.groupBy("account_id").agg(
        F.count(F.when(F.col("m") == month_a, 1)).alias("n_a"), F.count(F.when(F.col("m") == month_b, 1)).alias("n_b")
    )
    name = F.when((F.col("n_a") > 0) & (F.col("n_b") > 0), "both").when(F.col("n_a") > 0, "only_a").otherwise("only_b")
    return g.select("account_id", name.alias("set_name"), "n_a", "n_b")


def new_vs_returning_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active accounts split into new, returning and reactivated."""
    act = _activity(spark, root)
    first = act.groupBy("account_id").agg(F.min("month").alias("first_month"))
    prev = act.select("account_id", F.add_months("month", 1).alias("month"), F.lit(True).alias("_was_active"))
    j = act.join(first, "account_id").join(prev, ["account_id", "month"], "left")
    is_new = F.col("month") == F.col("first_month")
    g = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(is_new, 1)).alias("n_new"),
        F.count(F.when(~is_new & F.col("_was_active").isNull(), 1)).alias("n_reactivated"),
    )
    return g.select("month", "n_active", "n_new", (F.col("n_active") - F.col("n_new")).alias("n_returning"), "n_reactivated")


def cohort_retention(spark: SparkSession, root: str, end_month: str = "2026-06") -> DataFrame:
    """Share of each first-activity cohort active after each number of months."""
    act = _activity(spark, root)
    first = act.groupBy("account_id").agg(F.min("month").alias("cohort"))
    j = act.join(first, "account_id").withColumn("month_offset", months_between_starts(F.col("month"), F.col("cohort")))
    active = j.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("n_active"))
    end = F.to_date(F.lit(f"{end_month}-01"))
    sizes = first.where(F.col("cohort") <= end).groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort", "cohort_size", F.explode(F.sequence(F.lit(0), months_between_starts(end, F.col("cohort")))).alias("month_offset")
    )
    return grid.join(active, ["cohort", "month_offset"], "left").select(
        "cohort",
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        F.coalesce("n_active", F.lit(0)).alias("n_active"),
        (F.coalesce("n_active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def approx_distinct_accounts_per_merchant_day(spark: SparkSession, root: str, log2_entries: int = 13) -> DataFrame:
    """Exact entry counts and HyperLogLog estimates of distinct accounts per merchant and day.

    A sketch lists its values while they are few, so the many small groups stay small; full ones
    have a standard error of about 1%.
    """
    b = booked_entries(spark, root, ENTRY_CORE).where(F.col("merchant_id").isNotNull())
    g = b.groupBy("merchant_id", F.to_date("booked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.hll_sketch_estimate(F.hll_sketch_agg("account_id", log2_entries)).alias("_approx")
    )
    return g.select("merchant_id", "day", "n_entries", F.least("_approx", "n_entries").alias("approx_accounts"))


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of debit size per category group."""
    e = merchant_ledger(spark, root).where((F.col("status") == "booked") & is_eur() & (F.col("amount") < 0))
    g = e.groupBy("mcc_group").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(-F.col("amount"), [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return g.select(
        "mcc_group", "n", *[_money(F.col("q")[i]).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def heavy_hitter_merchants(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all booked entries.

    Counts are exact: a grouped count with map-side partial aggregation, so memory per
    task is bounded by the number of distinct merchants in it (a bounded reference
    table). The total includes entries without a merchant.
    """
    b = booked_entries(spark, root, ENTRY_CORE)
    per = b.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_entries"))
    # The grand total is a scalar subquery: its own partial count, never one partition.
    total = per.select(F.sum("est_entries")).scalar()
    return (
        per.withColumn("_n", total)
        .where(F.col("merchant_id").isNotNull() & (F.col("est_entries") >= F.lit(share) * F.col("_n")))
        .select("merchant_id", "est_entries", (F.col("est_entries") / F.col("_n")).alias("est_share"))
    )





def _booked_cte() -> str:
    from tessera.plans.ledger import CLEAN_LEDGER_CTE

    return CLEAN_LEDGER_CTE


# Reference SQL (DuckDB dialect) for jobs whose result plain SQL states exactly.
ACCOUNT_RUNNING_BALANCE_SQL = "WITH " + _booked_cte() + """
SELECT entry_id, account_id, booked_at, amount,
       ROW_NUMBER() OVER w AS entry_seq, SUM(amount) OVER w AS running_total
FROM booked WINDOW w AS (PARTITION BY account_id ORDER BY booked_at, entry_id ROWS UNBOUNDED PRECEDING)
"""

ROLLING_30DAY_SPEND_SQL = "WITH " + _booked_cte() + """,
card AS (SELECT *, epoch_us(booked_at) AS t FROM booked
         WHERE lower(trim(channel)) IN ('card_pos', 'card_online') AND currency = 'EUR')
SELECT entry_id, account_id, booked_at,
       CAST(-SUM(amount) OVER w AS DECIMAL(18, 2)) AS spend_30d, COUNT(*) OVER w AS n_30d
FROM card WINDOW w AS (PARTITION BY account_id ORDER BY t RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)
"""

MERCHANT_PARETO_ABC_SQL = "WITH " + _booked_cte() + """,
per AS (SELECT merchant_id, CAST(-SUM(amount) AS DECIMAL(18, 2)) AS spend FROM booked
        WHERE merchant_id IS NOT NULL AND upper(trim(currency)) = 'EUR' AND amount < 0 GROUP BY merchant_id),
r AS (SELECT merchant_id, spend, ROW_NUMBER() OVER w AS spend_rank, SUM(spend) OVER w AS cum,
             SUM(spend) OVER () AS total
      FROM per WINDOW w AS (ORDER BY spend DESC, merchant_id ROWS UNBOUNDED PRECEDING))
SELECT merchant_id, spend, CAST(spend_rank AS INTEGER) AS spend_rank, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN CAST(cum - spend AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(cum - spend AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

FIRST_LAST_ENTRY_PER_ACCOUNT_SQL = "WITH " + _booked_cte() + """
SELECT account_id, COUNT(*) AS n_entries,
       arg_min(entry_id, (booked_at, entry_id)) AS first_entry_id, MIN(booked_at) AS first_booked_at,
       arg_min(amount, (booked_at, entry_id)) AS first_amount,
       arg_max(entry_id, (booked_at, entry_id)) AS last_entry_id, MAX(booked_at) AS last_booked_at,
       arg_max(amount, (booked_at, entry_id)) AS last_amount
FROM booked GROUP BY account_id
"""

MODE_CHANNEL_PER_ACCOUNT_SQL = "WITH " + _booked_cte() + """,
per AS (SELECT account_id, lower(trim(channel)) AS c, COUNT(*) AS n FROM booked WHERE channel IS NOT NULL GROUP BY ALL)
SELECT account_id, arg_min(c, (-n, c)) AS top_channel, MAX(n) AS n_top, SUM(n) AS n_entries, COUNT(*) AS n_channels
FROM per GROUP BY account_id
"""

MERCHANT_MONTHLY_SUMMARY_SQL = "WITH " + _booked_cte() + """
SELECT merchant_id, strftime(booked_at, '%Y-%m') AS month, COUNT(*) AS n_entries, COUNT(DISTINCT account_id) AS n_accounts,
       -SUM(amount) AS total_spend, median(-CAST(amount AS DOUBLE)) AS median_spend, MAX(-amount) AS max_spend
FROM booked WHERE merchant_id IS NOT NULL AND currency = 'EUR' GROUP BY ALL
"""

RETAINED_ACCOUNTS_SQL = "WITH " + _booked_cte() + """,
g AS (SELECT account_id,
             COUNT(*) FILTER (WHERE strftime(booked_at, '%Y-%m') = '2026-05') AS n_a,
             COUNT(*) FILTER (WHERE strftime(booked_at, '%Y-%m') = '2026-06') AS n_b
      FROM booked GROUP BY account_id)
SELECT account_id, CASE WHEN n_a > 0 AND n_b > 0 THEN 'both' WHEN n_a > 0 THEN 'only_a' ELSE 'only_b' END AS set_name, n_a, n_b
FROM g WHERE n_a > 0 OR n_b > 0
"""

AMOUNT_HISTOGRAM_SQL = "WITH " + _booked_cte() + """,
x AS (SELECT -amount AS x FROM booked WHERE upper(trim(currency)) = 'EUR' AND amount < 0),
b AS (SELECT CASE WHEN x < 0 THEN 0 WHEN x >= 500 THEN 51 ELSE CAST(floor(x / 10) AS INTEGER) + 1 END AS bin FROM x),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 52))
SELECT bins.bin, CASE WHEN bins.bin = 0 THEN NULL ELSE (bins.bin - 1) * 10 END AS bin_lo,
       CASE WHEN bins.bin = 51 THEN NULL ELSE bins.bin * 10 END AS bin_hi, COUNT(b.bin) AS n
FROM bins LEFT JOIN b ON bins.bin = b.bin GROUP BY bins.bin
"""


def _enriched_ctes() -> str:
    from tessera.plans.enriched import ENRICHED_CTES

    return ENRICHED_CTES


SPEND_SUBTOTALS_SQL = "WITH " + _enriched_ctes() + """
SELECT region_name, branch_code, lower(trim(channel)) AS channel,
       CAST(GROUPING(region_name, branch_code, lower(trim(channel))) AS INTEGER) AS grouping_level,
       COUNT(*) AS n_entries, SUM(amount) AS net_amount, -SUM(CASE WHEN amount < 0 THEN amount ELSE 0 END) AS debit_total
FROM enriched WHERE status = 'booked' AND currency = 'EUR'
GROUP BY GROUPING SETS ((region_name, branch_code), (region_name), (lower(trim(channel))), ())
"""

CATEGORY_SPEND_SHARE_SQL = "WITH " + _enriched_ctes() + """,
per AS (SELECT region_name, mcc_group, COUNT(*) AS n_entries, -SUM(amount) AS spend
        FROM enriched WHERE status = 'booked' AND upper(trim(currency)) = 'EUR' AND amount < 0 GROUP BY ALL)
SELECT region_name, mcc_group, n_entries, spend,
       CAST(spend AS DOUBLE) / SUM(CAST(spend AS DOUBLE)) OVER (PARTITION BY region_name) AS share_of_region,
       CAST(spend AS DOUBLE) / SUM(CAST(spend AS DOUBLE)) OVER (PARTITION BY mcc_group) AS share_of_group
FROM per
"""

TOP_MERCHANTS_PER_GROUP_SQL = "WITH " + _enriched_ctes() + """,
per AS (SELECT mcc_group, merchant_id, any_value(merchant_name) AS merchant_name, -SUM(amount) AS total_spend, COUNT(*) AS n_entries
        FROM enriched WHERE status = 'booked' AND currency = 'EUR' AND merchant_id IS NOT NULL AND mcc_group IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY mcc_group ORDER BY total_spend DESC, merchant_id) AS merchant_rank FROM per)
SELECT mcc_group, merchant_rank, merchant_id, merchant_name, total_spend, n_entries FROM r WHERE merchant_rank <= 5
"""
