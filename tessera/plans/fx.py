"""Exchange-rate jobs: daily OHLC bars, cross rates and as-of conversion of ledger amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.text import norm_upper
from tessera.operators.joins import asof_join
from tessera.plans.ledger import clean_ledger
from tessera.sources.tables import Tables

# Quote feeds in order of precedence when two quote the same instant.
SOURCE_ORDER = ("feed_a", "feed_b")


def source_rank():
    """Position of a quote's source in ``SOURCE_ORDER`` (unknown sources last)."""
    rank = F.lit(len(SOURCE_ORDER))
    for i, name in reversed(list(enumerate(SOURCE_ORDER))):
        rank = F.when(F.col("source") == name, i).otherwise(rank)
    return rank


def valid_quote():
    return F.col("rate").isNotNull() & (F.col("rate") > 0)


def fx_daily_ohlc_from(quotes: DataFrame) -> DataFrame:
    q = quotes.select(
        norm_upper("currency").alias("currency"), F.to_date("quoted_at").alias("day"), "quoted_at", "rate", "quote_id",
        source_rank().alias("_src"), valid_quote().alias("_ok"),
    )
    ok = F.col("_ok")
    first = F.min(F.when(ok, F.struct("quoted_at", "_src", "quote_id", "rate")))
    last = F.max(F.when(ok, F.struct("quoted_at", (-F.col("_src")).alias("s"), (-F.col("quote_id")).alias("q"), "rate")))
    return q.groupBy("currency", "day").agg(
        first.alias("_o"),
        F.max(F.when(ok, F.col("rate"))).alias("high"),
        F.min(F.when(ok, F.col("rate"))).alias("low"),
        last.alias("_c"),
        F.count(F.when(ok, 1)).alias("n_quotes"),
        F.count(F.when(~ok, 1)).alias("n_bad"),
    ).select("currency", "day", F.col("_o.rate").alias("open"), "high", "low", F.col("_c.rate").alias("close"), "n_quotes", "n_bad")


def fx_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Daily open/high/low/close per currency over valid quotes; bad ticks counted."""
    return fx_daily_ohlc_from(Tables(spark, root).fx_rates)


def fx_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Closing cross rates for every ordered currency pair per day, EUR (close 1) included.

    The join is on the day only and pairs the currencies closing that day, a set bounded
    by the number of currency codes.
    """
    closes = fx_daily_ohlc(spark, root).where(F.col("close").isNotNull()).select("day", "currency", "close")
    eur = closes.select("day").distinct().select("day", F.lit("EUR").alias("currency"), F.lit(1.0).alias("close"))
    c = closes.unionByName(eur)
    b, q = c.alias("b"), c.alias("q")
    return b.join(q, (F.col("b.day") == F.col("q.day")) & (F.col("b.currency") != F.col("q.currency"))).select(
        F.col("b.day").alias("day"), F.col("b.currency").alias("base"), F.col("q.currency").alias("quote"),
        (F.col("q.close") / F.col("b.close")).alias("cross_rate"),
    )


def ledger_fx_conversion(spark: SparkSession, root: str, max_age_days: int = 7) -> DataFrame:
    """Each clean entry's amount in EUR at the latest valid quote of its currency at or
    before booking time and at most ``max_age_days`` old (as-of join).

    EUR entries, the bulk of the ledger, skip the join. The rest meet the quotes in a
    time-bucketed as-of join keyed by currency, so one busy currency is spread over its
    hours rather than sorted in one task.
    """
    e = clean_ledger(spark, root, ["entry_id", "currency", "amount", "booked_at"]).withColumn("ccy", norm_upper("currency"))
    quotes = Tables(spark, root).fx_rates.where(valid_quote()).select(
        norm_upper("currency").alias("ccy"), "quoted_at", "rate", "quote_id"
    )
    foreign = asof_join(
        e.where(F.col("ccy") != "EUR"), quotes, ["ccy"], "booked_at", "quoted_at", ["rate", "quote_id"],
        prefer=[-F.col("quote_id")], tolerance_seconds=max_age_days * 86_400, bucket_seconds=3_600,
    )
    home = e.where(F.col("ccy") == "EUR").select(
        *e.columns, F.lit(None).cast("timestamp_ntz").alias("quoted_at"), F.lit(1.0).alias("rate"), F.lit(None).cast("long").alias("quote_id")
    )
    out = foreign.unionByName(home)
    return out.select(
        "entry_id", "currency", "amount", "rate", "quoted_at", "quote_id",
        (F.col("amount").cast("double") / F.col("rate")).alias("amount_eur"),
    )


def fx_quote_gaps(spark: SparkSession, root: str, allowance_days: int = 7) -> DataFrame:
    """Stretches of more than ``allowance_days`` days without a valid quote, per currency.

    A gap longer than a day lies between days, so only the first and last valid quote of each
    day are put in order. The ends of the table's whole period close the outer stretches.
    """
    q = Tables(spark, root).fx_rates.select(norm_upper("currency").alias("currency"), "quoted_at", valid_quote().alias("valid"))
    period = q.agg(F.min("quoted_at").alias("first"), F.max("quoted_at").alias("last"))
    start, end = period.select("first").scalar(), period.select("last").scalar()
    currencies = q.select("currency").distinct()
    days = q.where("valid").groupBy("currency", F.to_date("quoted_at").alias("day")).agg(F.min("quoted_at").alias("first"), F.max("quoted_at").alias("last"))
    points = (
        days.select("currency", F.lit(1).alias("kind"), "first", "last")
        .unionByName(currencies.select("currency", F.lit(0).alias("kind"), start.alias("first"), start.alias("last")))
        .unionByName(currencies.select("currency", F.lit(2).alias("kind"), end.alias("first"), end.alias("last")))
    )
    in_order = Window.partitionBy("currency").orderBy("first", "kind")
    gaps = points.select(
        "currency",
        F.lag("last").over(in_order).alias("gap_from"),
        F.col("first").alias("gap_to"),
        (F.lag("kind").over(in_order) == 0).alias("open_start"),
        (F.col("kind") == 2).alias("open_end"),
    ).where(F.col("gap_to") - F.col("gap_from") > F.expr(f"INTERVAL {int(allowance_days)} DAYS"))
    bad = q.where(~F.col("valid")).select(F.col("currency").alias("_currency"), "quoted_at")
    inside = (F.col("currency") == F.col("_currency")) & F.col("quoted_at").between(F.col("gap_from"), F.col("gap_to"))
    hours = (F.unix_micros(F.col("gap_to").cast("timestamp")) - F.unix_micros(F.col("gap_from").cast("timestamp"))) / 3.6e9
    return gaps.join(bad, inside, "left").groupBy("currency", "gap_from", "gap_to", hours.alias("gap_hours"), "open_start", "open_end").agg(
        F.count("quoted_at").alias("n_bad")
    )


FX_QUOTE_GAPS_SQL = """
WITH q AS (SELECT upper(trim(currency)) AS c, quoted_at AS t, coalesce(rate > 0, false) AS ok FROM fx_rates),
p AS (SELECT MIN(t) AS a, MAX(t) AS b FROM q),
pts AS (SELECT DISTINCT c, t, 1 AS k FROM q WHERE ok UNION ALL SELECT DISTINCT c, a, 0 FROM q, p UNION ALL SELECT DISTINCT c, b, 2 FROM q, p),
g AS (SELECT c, LAG(t) OVER w AS a, t AS b, LAG(k) OVER w = 0 AS s, k = 2 AS e FROM pts WINDOW w AS (PARTITION BY c ORDER BY t, k))
SELECT c, a, b, epoch_us(b) / 3.6e9 - epoch_us(a) / 3.6e9, s, e, (SELECT COUNT(*) FROM q WHERE q.c = g.c AND NOT ok AND t BETWEEN a AND b)
FROM g WHERE b - a > INTERVAL 7 DAY
"""

# Reference SQL (DuckDB dialect) for the as-of conversion.
LEDGER_FX_CONVERSION_SQL = """
WITH clean AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
    FROM ledger_entries) WHERE rn = 1
),
q AS (SELECT upper(trim(currency)) AS c, quoted_at, rate, quote_id FROM fx_rates WHERE rate > 0),
m AS (
  SELECT e.entry_id, e.currency, e.amount, q.rate, q.quoted_at, q.quote_id,
         ROW_NUMBER() OVER (PARTITION BY e.entry_id ORDER BY q.quoted_at DESC, q.quote_id) AS k
  FROM clean e JOIN q ON q.c = upper(trim(e.currency)) AND q.quoted_at <= e.booked_at
                     AND q.quoted_at >= e.booked_at - INTERVAL 7 DAY
  WHERE upper(trim(e.currency)) <> 'EUR'
)
SELECT e.entry_id, e.currency, e.amount,
       CASE WHEN upper(trim(e.currency)) = 'EUR' THEN 1.0 ELSE m.rate END AS rate,
       m.quoted_at, m.quote_id,
       CAST(e.amount AS DOUBLE) / (CASE WHEN upper(trim(e.currency)) = 'EUR' THEN 1.0 ELSE m.rate END) AS amount_eur
FROM clean e LEFT JOIN m ON e.entry_id = m.entry_id AND m.k = 1
"""

FX_DAILY_OHLC_SQL = """
WITH q AS (
  SELECT upper(trim(currency)) AS currency, CAST(quoted_at AS DATE) AS day, quoted_at, rate, quote_id,
         CASE source WHEN 'feed_a' THEN 0 WHEN 'feed_b' THEN 1 ELSE 2 END AS src,
         (rate IS NOT NULL AND rate > 0) AS ok
  FROM fx_rates
)
SELECT currency, day,
       arg_min(rate, (quoted_at, src, quote_id)) FILTER (WHERE ok) AS open,
       MAX(rate) FILTER (WHERE ok) AS high, MIN(rate) FILTER (WHERE ok) AS low,
       arg_max(rate, (quoted_at, -src, -quote_id)) FILTER (WHERE ok) AS close,
       COUNT(*) FILTER (WHERE ok) AS n_quotes, COUNT(*) FILTER (WHERE NOT ok OR ok IS NULL) AS n_bad
FROM q GROUP BY ALL
"""
