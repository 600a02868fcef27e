"""The account master, rebuilt from its change feed (CDC), and jobs over current accounts.

A change carries the full row image. The feed redelivers changes, commits some late
(a higher change_id dated earlier than an applied change) and sends no-op updates. The
rule for the current table is order-free: per account, the change with the greatest
(changed_at, change_id) decides. Being a max, it is idempotent and can be applied batch
by batch in any split, as long as deletions are kept as tombstones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from tessera.operators.latest import pick_per_key
from tessera.operators.ranking import bucketed_previous, join_carry
from tessera.session import cut_lineage
from tessera.sources.tables import SCHEMAS, Tables

TRACKED = ["holder_name", "email", "iban", "status", "tier", "branch_code", "credit_limit", "address"]
CHANGE_COLUMNS = ["change_id", "account_id", "op", "changed_at", *TRACKED]
CURRENT_COLUMNS = ["account_id", *TRACKED, "last_changed_at", "last_change_id"]


def latest_changes(changes: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Per account, the change with the greatest (changed_at, change_id), deletes included."""
    cols = ["change_id", "account_id", "op", "changed_at", *tracked]
    return pick_per_key(changes.select(*cols), ["account_id"], ["changed_at", "change_id"], pick="max")


def to_current(latest: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    return latest.where(F.col("op") != "D").select(
        "account_id", *tracked, F.col("changed_at").alias("last_changed_at"), F.col("change_id").alias("last_change_id")
    )


def current_accounts_from(changes: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    return to_current(latest_changes(changes, tracked), tracked)


def current_accounts(spark: SparkSession, root: str, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """The current accounts table: one row per account whose deciding change is not a D.
    ``tracked`` limits the attribute columns carried (default: all)."""
    return current_accounts_from(Tables(spark, root).account_changes, tracked)


def account_upsert_current(spark: SparkSession, root: str) -> DataFrame:
    return current_accounts(spark, root)


BUCKETS = 64


def _placed(changes: DataFrame) -> DataFrame:
    return changes.withColumn("bucket", F.pmod(F.xxhash64("account_id"), F.lit(BUCKETS)).cast("int"))


def _slots_in_use(spark: SparkSession, state_dir: str) -> dict[int, int]:
    """The slot that holds the current version of each bucket. Empty before the first merge."""
    try:
        slots = spark.read.schema("bucket int, slot int, batch_id long").parquet(f"{state_dir}/in_use")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    # BUCKETS rows for each batch.
    latest = slots.groupBy("bucket").agg(F.max_by("slot", "batch_id").alias("slot"))
    return {row.bucket: row.slot for row in latest.collect()}


def _stored(spark: SparkSession, state_dir: str, slots: Mapping[int, int]) -> DataFrame:
    """Deciding changes of the buckets in ``slots``, each read from its slot alone."""
    folders = StructType([StructField("slot", IntegerType()), StructField("bucket", IntegerType())])
    schema = StructType([*(f for f in SCHEMAS["account_changes"].fields), *folders.fields])
    wanted = reduce(Column.__or__, [(F.col("slot") == slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot]) for slot in (0, 1)])
    return spark.read.schema(schema).parquet(f"{state_dir}/accounts").where(wanted & F.col("account_id").isNotNull())


def merge_changes(state_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of changes into the current-accounts table at ``state_dir``.

    Accounts are dealt into buckets, and only buckets that the batch touches are written again. Each has
    two slots: the merged version goes to the free one, ``in_use`` then switches readers to it, and the
    old version is emptied. Personal data of a deleted account is thereby gone from all files; its id and
    the place of its deletion stay, so that a late change cannot bring it back. A batch that is run again,
    also after it stopped half way, leaves the same table. Readers that started before a merge start again.
    """
    spark = batch.sparkSession
    new = cut_lineage(_placed(latest_changes(batch)))
    touched = [row.bucket for row in new.select("bucket").distinct().collect()]
    used = _slots_in_use(spark, state_dir)
    old = {bucket: used[bucket] for bucket in touched if bucket in used}
    free = {bucket: 1 - old.get(bucket, 1) for bucket in touched}
    both = new.unionByName(_stored(spark, state_dir, old).select(*new.columns)) if old else new
    if touched:
        slot = F.create_map(*(F.lit(value) for pair in free.items() for value in pair))[F.col("bucket")]
        _replace_buckets(cut_lineage(_placed(latest_changes(both)).withColumn("slot", slot)), state_dir)
    slots = spark.createDataFrame(list((used | free).items()), "bucket int, slot int")
    slots.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/in_use/batch_id={batch_id}")
    if old:
        emptied = spark.createDataFrame([(slot, bucket) for bucket, slot in old.items()], "slot int, bucket int")
        nothing = spark.createDataFrame([], SCHEMAS["account_changes"])
        _replace_buckets(nothing.unionByName(emptied, allowMissingColumns=True), state_dir)


def _replace_buckets(rows: DataFrame, state_dir: str) -> None:
    """Write ``rows`` over the slots and buckets that they name."""
    by_bucket = rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_bucket.partitionBy("slot", "bucket").parquet(f"{state_dir}/accounts")


def current_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current accounts as the batches merged so far leave them."""
    return to_current(_stored(spark, state_dir, _slots_in_use(spark, state_dir)))


CHANGE_ORDER = ["changed_at", "change_id"]


def version_starts(changes: DataFrame, compared: Sequence[Column]) -> DataFrame:
    """Changes that open a new version of an account, in the order of ``CHANGE_ORDER``.

    An I or U change opens a version when none is in force or when the ``compared`` expressions
    differ (null-safely) from the change before it. Adds ``version_no``, ``valid_to`` (time of the
    next change with a time that opens a version or is a D) and ``n_changes`` (changes up to the next
    such change, timed or not). Identical rows count once.

    Changes are put in order per account and month. What a month needs from the others (the change
    before it, the numbers so far and the next boundary) comes from one table with a row per account
    and month. An account with a very long log is spread over its months.
    """
    keys = ["_account", "_month"]
    month = F.coalesce(F.trunc("changed_at", "month"), F.lit("0001-01-01").cast("date"))
    c = changes.withColumns({"_account": F.coalesce("account_id", F.lit(-(1 << 63))), "_month": month})
    in_month = Window.partitionBy(*keys).orderBy(*CHANGE_ORDER)
    state = F.struct(F.coalesce("op", F.lit("D")).alias("op"), F.struct(*(e.alias(f"c{i}") for i, e in enumerate(compared))).alias("values"))
    d = (
        c.repartition(*keys)
        .dropDuplicates([*keys, "change_id"])
        .withColumn("_state", state)
        .withColumns({"_at": F.row_number().over(in_month), "_before": F.lag("_state").over(in_month)})
    )

    def opens(now: str, before: str) -> Column:
        same = (F.col(f"{before}.op") != "D") & F.col(f"{before}.values").eqNullSafe(F.col(f"{now}.values"))
        return (F.col(f"{now}.op") != "D") & ~F.coalesce(same, F.lit(False))

    first = F.col("_at") == 1
    ends = F.col("op").eqNullSafe("D")
    d = d.withColumn("_opens", ~first & opens("_state", "_before")).drop("_before")
    d = d.withColumn("_bound", ~first & (F.col("_opens") | ends))
    months = d.groupBy(*keys).agg(
        F.max(F.when(first, F.struct("_state", ends.alias("ends"), "changed_at"))).alias("first"),
        F.max_by("_state", "_at").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("_opens").alias("n_opens"),
        F.min(F.when(F.col("_bound"), F.col("_at"))).alias("bound_at"),
        F.min(F.when(F.col("_bound"), F.col("changed_at"))).alias("bound_time"),
    )
    account = Window.partitionBy("_account").orderBy("_month")
    earlier, later = account.rowsBetween(Window.unboundedPreceding, -1), account.rowsBetween(1, Window.unboundedFollowing)
    months = (
        months.withColumn("before", F.lag("last").over(account))
        .withColumn("state", F.col("first._state"))
        .withColumn("first_opens", opens("state", "before"))
        .withColumn("first_bound", F.col("first_opens") | F.col("first.ends"))
        .withColumn("rows_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("bound_at", F.col("rows_before") + F.when(F.col("first_bound"), 1).otherwise(F.col("bound_at")))
        .withColumn("bound_time", F.coalesce(F.when(F.col("first_bound"), F.col("first.changed_at")), F.col("bound_time")))
    )
    carried = months.select(
        *keys,
        "first_opens",
        "first_bound",
        "rows_before",
        F.coalesce(F.sum(F.col("n_opens") + F.col("first_opens").cast("int")).over(earlier), F.lit(0)).alias("versions_before"),
        F.first("bound_time", ignorenulls=True).over(later).alias("next_time"),
        F.coalesce(F.first("bound_at", ignorenulls=True).over(later), F.sum("n").over(Window.partitionBy("_account")) + 1).alias("next_at"),
    )
    following = in_month.rowsBetween(1, Window.unboundedFollowing)
    joined = d.join(carried, keys)
    opened, bound = F.col("_opens") | (first & F.col("first_opens")), F.col("_bound") | (first & F.col("first_bound"))
    at = F.col("rows_before") + F.col("_at")
    numbered = joined.withColumns({"_opened": opened, "_is_bound": bound, "_at": at}).withColumns(
        {
            "version_no": (F.col("versions_before") + F.sum(F.col("_opened").cast("int")).over(in_month)).cast("int"),
            "valid_to": F.coalesce(F.first(F.when(F.col("_is_bound"), F.col("changed_at")), ignorenulls=True).over(following), F.col("next_time")),
            "_next": F.coalesce(F.first(F.when(F.col("_is_bound"), F.col("_at")), ignorenulls=True).over(following), F.col("next_at")),
        }
    )
    return numbered.where("_opened").select(*changes.columns, "version_no", "valid_to", (F.col("_next") - F.col("_at")).alias("n_changes"))


def account_history_from(changes: DataFrame) -> DataFrame:
    """Type-2 history: one row per version with [valid_from, valid_to)."""
    versions = version_starts(changes.select(*CHANGE_COLUMNS), [F.col(c) for c in TRACKED])
    return versions.select(
        "account_id",
        "version_no",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *TRACKED,
        F.col("change_id").alias("opened_by"),
    )


def account_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return account_history_from(Tables(spark, root).account_changes)


def refresh_history(history: DataFrame, change_log: DataFrame, new_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Incremental history update. Accounts touched by ``new_changes`` are rebuilt from
    their logged plus new changes, so their open version is closed rather than copied;
    other accounts keep their rows. Returns (history, change log) to write next."""
    log = change_log.select(*CHANGE_COLUMNS).unionByName(new_changes.select(*CHANGE_COLUMNS)).dropDuplicates(["change_id"])
    touched = new_changes.select("account_id").distinct()
    kept = history.join(touched, "account_id", "left_anti")
    rebuilt = account_history_from(log.join(touched, "account_id", "left_semi"))
    return kept.unionByName(rebuilt), log


def write_history(spark: SparkSession, path: str, new_changes: DataFrame, previous: str | None = None) -> DataFrame:
    """Write the history after ``new_changes`` below ``path`` and return it.

    ``previous`` is the folder of the run before; without it the history starts with these
    changes. Each run writes a folder of its own, so one that stops half way is simply repeated.
    """
    if previous:
        history, log = (spark.read.parquet(f"{previous}/{part}") for part in ("history", "change_log"))
        history, log = refresh_history(history, log, new_changes)
    else:
        history, log = account_history_from(new_changes), new_changes.select(*CHANGE_COLUMNS).dropDuplicates(["change_id"])
    log.write.mode("overwrite").parquet(f"{path}/change_log")
    history.write.mode("overwrite").parquet(f"{path}/history")
    return spark.read.parquet(f"{path}/history")


def account_status_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Pack each account's changes into intervals of unchanged (normalized) status."""
    changes = Tables(spark, root).account_changes.select("account_id", "change_id", "op", "changed_at", "status")
    status = F.lower(F.trim("status"))
    return version_starts(changes, [status]).select(
        "account_id", status.alias("status"), F.col("changed_at").alias("valid_from"), "valid_to", "n_changes", F.col("change_id").alias("first_change_id")
    )


def _strip_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_credit_limit(raw) -> tuple:
    """(amount as decimal(18,2), how it was coerced) for raw credit-limit text.

    Accepted forms: ``2500`` / ``2500.5`` / ``2500.00``; thousands commas ``2,500.00``;
    decimal comma ``2500,00``. Empty or null text is 'missing' (0.00); anything else,
    negatives included, is 'defaulted' (0.00).
    """
    t = _strip_ws(raw)
    plain = t.rlike(r"^[0-9]+(\.[0-9]{1,2})?$")
    grouped = t.rlike(r"^[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{1,2})?$")
    comma_dec = t.rlike(r"^[0-9]+,[0-9]{1,2}$")
    parsed = (
        F.when(plain, F.try_to_number(t, F.lit("9999999999999999.99")))
        .when(grouped, F.try_to_number(F.regexp_replace(t, ",", ""), F.lit("9999999999999999.99")))
        .when(comma_dec, F.try_to_number(F.regexp_replace(t, ",", "."), F.lit("9999999999999999.99")))
    ).cast("decimal(18,2)")
    missing = t.isNull() | (t == "")
    amount = F.when(missing, F.lit(0).cast("decimal(18,2)")).otherwise(F.coalesce(parsed, F.lit(0).cast("decimal(18,2)")))
    how = F.when(missing, "missing").when(parsed.isNotNull(), "parsed").otherwise("defaulted")
    return amount, how


def coerce_credit_limits(spark: SparkSession, root: str) -> DataFrame:
    c = Tables(spark, root).account_changes.dropDuplicates(["change_id"])
    amount, how = parse_credit_limit(F.col("credit_limit"))
    return c.select(
        "change_id", "account_id", F.col("credit_limit").alias("credit_limit_raw"), amount.alias("credit_limit"), how.alias("coercion")
    )


def mask_email(email):
    e = F.lower(F.trim(email))
    local = F.regexp_extract(e, r"^(.*)@[^@]*$", 1)
    domain = F.substring_index(e, "@", -1)
    ok = e.isNotNull() & (e != "") & e.contains("@")
    return F.when(ok, F.concat(F.substring(local, 1, 1), F.lit("***@"), domain))


def mask_iban(iban):
    s = F.regexp_replace(iban, r"\s", "")
    n = F.length(s)
    return F.when(n >= 9, F.concat(F.substring(s, 1, 4), F.repeat(F.lit("*"), n - 8), F.substring(s, -4, 4)))


def initials(name):
    words = F.filter(F.split(name, r"\s+"), lambda w: w != "")
    return F.when(name.isNotNull(), F.array_join(F.transform(words, lambda w: F.upper(F.substring(w, 1, 1))), ""))


def pii_masked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts for analysts: email, IBAN and holder name masked."""
    cur = current_accounts(spark, root)
    return cur.select(
        "account_id",
        "status",
        "tier",
        "branch_code",
        mask_email(F.col("email")).alias("email_masked"),
        mask_iban(F.col("iban")).alias("iban_masked"),
        initials(F.col("holder_name")).alias("holder_initials"),
    )


def write_masked_accounts(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Publish the masked accounts to ``path``, replacing what is there."""
    pii_masked_accounts(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cdc_out_of_order_report(spark: SparkSession, root: str, ids_per_block: int = 1 << 16) -> DataFrame:
    """Per account: redeliveries, out-of-order commits, same-instant changes, no-op updates.

    A change is out of order when an earlier change id of the account carries a later
    time. That running maximum is computed per account and block of ``ids_per_block``
    change ids, plus the maximum of all earlier blocks; the no-op check takes the
    previous change by time from :func:`bucketed_previous`. Neither sorts a whole
    account's log in one task.
    """
    raw = Tables(spark, root).account_changes.select(*CHANGE_COLUMNS)
    per_change = raw.groupBy(*CHANGE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    block = F.floor(F.col("change_id") / F.lit(int(ids_per_block)))
    d = per_change.withColumn("_blk", block)
    in_block = Window.partitionBy("account_id", "_blk").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_imax", F.max("changed_at").over(in_block))
    per_block = d.groupBy("account_id", "_blk").agg(F.max("changed_at").alias("_bmax"))
    earlier_blocks = Window.partitionBy("account_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("account_id", "_blk", F.max("_bmax").over(earlier_blocks).alias("_cmax"))
    d = join_carry(d, carry, ["account_id", "_blk"])
    d = bucketed_previous(d, ["account_id"], F.trunc("changed_at", "month"), CHANGE_ORDER, TRACKED)
    same_instant = Window.partitionBy("account_id", "changed_at")
    attrs = F.struct(*TRACKED)
    prev_attrs = F.struct(*[F.col(f"_prev.{a}").alias(a) for a in TRACKED])
    flags = d.select(
        "account_id",
        "_copies",
        (F.greatest("_imax", "_cmax") > F.col("changed_at")).alias("_ooo"),
        (F.count(F.lit(1)).over(same_instant) > 1).alias("_same"),
        ((F.col("op") == "U") & F.col("_prev.change_id").isNotNull() & F.coalesce(prev_attrs.eqNullSafe(attrs), F.lit(False))).alias("_noop"),
    )
    return (
        flags.groupBy("account_id")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_changes"),
            F.count(F.when(F.col("_ooo"), 1)).alias("n_out_of_order"),
            F.count(F.when(F.col("_same"), 1)).alias("n_same_instant"),
            F.count(F.when(F.col("_noop"), 1)).alias("n_noop"),
        )
        .withColumn("n_redelivered", F.col("n_rows") - F.col("n_changes"))
        .where("n_redelivered > 0 OR n_out_of_order > 0 OR n_same_instant > 0 OR n_noop > 0")
        .select("account_id", "n_rows", "n_redelivered", "n_changes", "n_out_of_order", "n_same_instant", "n_noop")
    )


def latest_balances(snapshots: DataFrame) -> DataFrame:
    """Per account, the latest snapshot day and, if restated that day, the greatest balance."""
    return pick_per_key(
        snapshots.select("account_id", "snapshot_date", "balance"), ["account_id"], ["snapshot_date", "balance"], pick="max"
    )


def credit_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Share of the credit limit in use from the latest balance, with bands."""
    cur = current_accounts(spark, root)
    limit, _ = parse_credit_limit(F.col("credit_limit"))
    bal = latest_balances(Tables(spark, root).balance_snapshots)
    j = cur.select("account_id", "tier", limit.alias("credit_limit")).join(bal, "account_id")
    used = F.when(F.col("balance") < 0, -F.col("balance")).otherwise(F.lit(0)).cast("decimal(18,2)")
    j = j.withColumn("used", used).withColumn(
        "utilisation",
        F.when(F.col("credit_limit") == 0, F.lit(None)).otherwise(F.col("used").cast("double") / F.col("credit_limit").cast("double")),
    )
    band = (
        F.when(F.col("used") == 0, "none")
        .when(F.col("credit_limit") == 0, "no_limit")
        .when(F.col("utilisation") < 0.5, "low")
        .when(F.col("utilisation") <= 1, "high")
        .otherwise("over")
    )
    return j.select("account_id", "tier", "credit_limit", "balance", "used", "utilisation", band.alias("band"))


def dormant_accounts(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00", days: int = 90) -> DataFrame:
    """Current accounts with no booked entry in the ``days`` before ``as_of``."""
    from tessera.plans.ledger import booked_entries

    cutoff = F.to_timestamp_ntz(F.lit(as_of))
    start = cutoff - F.expr(f"INTERVAL {int(days)} DAYS")
    activity = (
        booked_entries(spark, root, ["account_id", "booked_at"])
        .where(F.col("booked_at") < cutoff)
        .groupBy("account_id")
        .agg(
            F.max("booked_at").alias("last_booked_at"),
            F.max(F.when(F.col("booked_at") >= start, 1)).alias("_recent"),
        )
    )
    cur = current_accounts(spark, root, ["status", "tier"]).select("account_id", "status", "tier")
    return (
        cur.join(activity, "account_id", "left")
        .where(F.col("_recent").isNull())
        .select("account_id", "status", "tier", "last_booked_at")
    )


def account_balance_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank accounts by latest balance within their branch.

    Balances are ranked within steps of similar size; a step adds the accounts and distinct
    balances of all greater ones in the branch. No task sorts a whole branch.
    """
    snaps = Tables(spark, root).balance_snapshots
    bal = pick_per_key(snaps.select("account_id", "snapshot_date", "balance"), ["account_id"], ["snapshot_date", "balance"])
    cur = current_accounts(spark, root, ["branch_code"]).select("account_id", "branch_code")
    size = F.col("balance").cast("double")
    j = bal.join(cur, "account_id").withColumn("_step", -F.signum(size) * F.floor(F.log2(F.abs(size) + 1) * 8))
    steps = j.groupBy("branch_code", "_step").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("balance").alias("_distinct"))
    branch = Window.partitionBy("branch_code")
    greater = branch.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    carry = steps.select(
        "branch_code",
        "_step",
        F.coalesce(F.sum("_n").over(greater), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_distinct").over(greater), F.lit(0)).alias("_distinct_before"),
        F.sum("_n").over(branch).alias("_all"),
    )
    in_step = Window.partitionBy("branch_code", "_step")
    by_balance = in_step.orderBy(F.col("balance").desc())
    ranked = j.withColumns(
        {
            "_rank": F.rank().over(by_balance),
            "_dense": F.dense_rank().over(by_balance),
            "_row": F.row_number().over(in_step.orderBy(F.col("balance").desc(), "account_id")),
        }
    )
    rank, row, n = F.col("_before") + F.col("_rank"), F.col("_before") + F.col("_row"), F.col("_all")
    # The first n % 10 tenths hold one account more than the others.
    small, longer = F.floor(n / 10), n % 10
    in_longer = row <= longer * (small + 1)
    decile = F.when(in_longer, F.ceil(row / (small + 1))).otherwise(longer + F.ceil(F.try_divide(row - longer * (small + 1), small)))
    return join_carry(ranked, carry, ["branch_code", "_step"]).select(
        "account_id",
        "branch_code",
        "snapshot_date",
        "balance",
        rank.cast("int").alias("bal_rank"),
        (F.col("_distinct_before") + F.col("_dense")).cast("int").alias("dense_rank"),
        F.when(n == 1, F.lit(0.0)).otherwise((rank - 1) / (n - 1)).cast("double").alias("pct_rank"),
        decile.cast("int").alias("decile"),
    )


# Reference SQL (DuckDB dialect) for the current accounts table, as a reusable CTE.
CURRENT_ACCOUNTS_CTE = """
cur AS (
  SELECT account_id, holder_name, email, iban, status, tier, branch_code, credit_limit, address,
         changed_at AS last_changed_at, change_id AS last_change_id
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM account_changes)
  WHERE rn = 1 AND op <> 'D'
)
"""

ACCOUNT_UPSERT_CURRENT_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + " SELECT * FROM cur"

ACCOUNT_BALANCE_RANK_SQL = "WITH " + CURRENT_ACCOUNTS_CTE + """,
bal AS (SELECT account_id, snapshot_date, balance FROM balance_snapshots
        QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY snapshot_date DESC, balance DESC) = 1)
SELECT account_id, branch_code, snapshot_date, balance, RANK() OVER b, DENSE_RANK() OVER b, PERCENT_RANK() OVER b,
       NTILE(10) OVER (PARTITION BY branch_code ORDER BY balance DESC, account_id)
FROM bal JOIN cur USING (account_id) WINDOW b AS (PARTITION BY branch_code ORDER BY balance DESC)
"""

# Reference SQL (DuckDB dialect) for the change-feed quality report. Nulls sort first, as in Spark.
CDC_OUT_OF_ORDER_REPORT_SQL = """
WITH per_change AS (
  SELECT change_id, account_id, op, changed_at, holder_name, email, iban, status, tier, branch_code,
         credit_limit, address, COUNT(*) AS copies
  FROM account_changes GROUP BY ALL
),
flags AS (
  SELECT account_id, copies,
         MAX(changed_at) OVER (PARTITION BY account_id ORDER BY change_id NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > changed_at AS ooo,
         COUNT(*) OVER (PARTITION BY account_id, changed_at) > 1 AS same,
         op = 'U' AND LAG(change_id) OVER w IS NOT NULL
           AND coalesce(LAG(struct_pack(holder_name, email, iban, status, tier, branch_code, credit_limit, address)) OVER w
                        IS NOT DISTINCT FROM struct_pack(holder_name, email, iban, status, tier, branch_code, credit_limit, address),
                        false) AS noop
  FROM per_change
  WINDOW w AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST)
),
per_account AS (
  SELECT account_id, SUM(copies) AS n_rows, COUNT(*) AS n_changes,
         COUNT(*) FILTER (WHERE ooo) AS n_out_of_order, COUNT(*) FILTER (WHERE same) AS n_same_instant,
         COUNT(*) FILTER (WHERE noop) AS n_noop
  FROM flags GROUP BY account_id
)
SELECT account_id, n_rows, n_rows - n_changes AS n_redelivered, n_changes, n_out_of_order, n_same_instant, n_noop
FROM per_account
WHERE n_rows > n_changes OR n_out_of_order > 0 OR n_same_instant > 0 OR n_noop > 0
"""

COERCE_CREDIT_LIMITS_SQL = """
WITH c AS (SELECT DISTINCT * FROM account_changes),
t AS (SELECT change_id, account_id, credit_limit, regexp_replace(credit_limit, '^\\s+|\\s+$', '', 'g') AS t FROM c),
p AS (SELECT *, CASE
        WHEN regexp_full_match(t, '[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(t AS DECIMAL(18,2))
        WHEN regexp_full_match(t, '[0-9]{1,3}(,[0-9]{3})+(\\.[0-9]{1,2})?') THEN TRY_CAST(replace(t, ',', '') AS DECIMAL(18,2))
        WHEN regexp_full_match(t, '[0-9]+,[0-9]{1,2}') THEN TRY_CAST(replace(t, ',', '.') AS DECIMAL(18,2)) END AS v FROM t)
SELECT change_id, account_id, credit_limit AS credit_limit_raw,
       CASE WHEN t IS NULL OR t = '' THEN 0 ELSE coalesce(v, 0) END AS credit_limit,
       CASE WHEN t IS NULL OR t = '' THEN 'missing' WHEN v IS NOT NULL THEN 'parsed' ELSE 'defaulted' END AS coercion
FROM p
"""
