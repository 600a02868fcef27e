"""Mobile-app event jobs: deduplication, activity, funnels, sessions, payload parsing,
IP geolocation and device-sharing clusters.

The feed replays events (same event_id, later received_at) and delivers some twice.
``distinct_events`` keeps each event once, as its earliest received copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.network import ipv4_number
from tessera.operators.graph import connected_components
from tessera.operators.joins import range_join
from tessera.operators.latest import pick_per_key
from tessera.operators.ranking import bucketed_previous, bucketed_running, grouped_median
from tessera.sources.tables import Tables

# IPv4 blocks are cut into /16 bins (65,536 addresses) for the range join.
IP_BIN = 65_536
SESSION_GAP_MINUTES = 30
SESSION_COLUMNS = ["device_id", "event_time", "event_type"]


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each event_id once: its copy with the earliest received_at, with only ``columns`` if given."""
    kept = ["event_id", *columns] if columns else None
    return pick_per_key(events, ["event_id"], ["received_at"], pick="min", columns=kept)


def latest_device_event(spark: SparkSession, root: str) -> DataFrame:
    """Latest event per device and event type (event_time, received_at, event_id)."""
    ev = Tables(spark, root).app_events.select("device_id", "event_type", "event_id", "event_time", "received_at", "account_id")
    return pick_per_key(ev, ["device_id", "event_type"], ["event_time", "received_at", "event_id"], pick="max")


def daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Daily, 7-day and 28-day distinct counts of accounts that logged in.

    Each distinct (account, login day) is spread to the days whose trailing window
    contains it (7 or 28 rows), so every count is an exact distinct count over a fixed
    multiple of the input, with no per-day set held in memory.
    """
    logins = Tables(spark, root).app_events.where((F.col("event_type") == "login") & F.col("account_id").isNotNull())
    days = logins.select("account_id", F.to_date("event_time").alias("day")).distinct()
    span = days.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select(F.explode(F.sequence("d0", "d1")).alias("day"))

    def rolling(n: int, name: str) -> DataFrame:
        covered = days.select("account_id", F.explode(F.sequence(F.col("day"), F.date_add("day", n - 1))).alias("day"))
        return covered.groupBy("day").agg(F.count_distinct("account_id").alias(name))

    dau = days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    out = calendar.join(dau, "day", "left").join(rolling(7, "wau"), "day", "left").join(rolling(28, "mau"), "day", "left")
    return out.select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("dau", "wau", "mau")])


def login_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive login days per account (gaps and islands)."""
    logins = Tables(spark, root).app_events.where((F.col("event_type") == "login") & F.col("account_id").isNotNull())
    per_day = logins.groupBy("account_id", F.to_date("event_time").alias("day")).agg(
        F.count_distinct("event_id").alias("n")
    )
    # An event_id is one login, so it lies on one day: per-day distinct counts add up.
    w = Window.partitionBy("account_id").orderBy("day")
    grp = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    g = per_day.withColumn("_g", grp).groupBy("account_id", "_g").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"), F.sum("n").alias("n_logins")
    )
    return g.select(
        "account_id",
        "streak_start",
        "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("n_days"),
        F.col("n_logins").cast("long").alias("n_logins"),
    )


def locate_ips(events: DataFrame, blocks: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add ip_num and the containing block (smallest block_id if several) to each row.

    Blocks are binned by /16 and met on the bin. Rows must be unique on ``event_id``.
    """
    named = blocks.select("block_id", "ip_from", "ip_to", "country", "city")
    ev = events.withColumn("ip_num", ipv4_number(F.col(ip_col)))
    matched = range_join(ev, named, "ip_num", "ip_from", "ip_to", IP_BIN, how="left")
    cols = [c for c in ev.columns]
    best = F.min(F.struct("block_id", "country", "city"))
    return (
        matched.groupBy(*cols)
        .agg(best.alias("_b"))
        .select(*cols, F.col("_b.block_id").alias("block_id"), F.col("_b.country").alias("country"), F.col("_b.city").alias("city"))
    )


def event_ip_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event's client address located in the IP block table."""
    t = Tables(spark, root)
    ev = distinct_events(t.app_events, ["client_ip"])
    return locate_ips(ev, t.ip_blocks).select("event_id", "client_ip", "ip_num", "block_id", "country", "city")


def impossible_travel_logins(spark: SparkSession, root: str, max_minutes: int = 120) -> DataFrame:
    """Logins located in another country than the account's previous located login at
    most ``max_minutes`` earlier."""
    t = Tables(spark, root)
    logins = distinct_events(t.app_events, ["event_type", "account_id", "event_time", "client_ip"]).where((F.col("event_type") == "login") & F.col("account_id").isNotNull())
    located = locate_ips(logins.select("event_id", "account_id", "event_time", "client_ip"), t.ip_blocks).where(
        F.col("country").isNotNull()
    )
    # The previous located login per account, split by day so a busy account is not one sort.
    j = bucketed_previous(located, ["account_id"], F.to_date("event_time"), ["event_time", "event_id"], ["country"], name="_p")
    minutes = (F.unix_micros(F.col("event_time").cast("timestamp")) - F.unix_micros(F.col("_p.event_time").cast("timestamp"))) / 6e7
    return (
        j.withColumn("minutes_since", minutes)
        .where(F.col("_p").isNotNull() & (F.col("_p.country") != F.col("country")) & (F.col("minutes_since") <= max_minutes))
        .select(
            "event_id", "account_id", "event_time", "country",
            F.col("_p.event_id").alias("prev_event_id"), F.col("_p.country").alias("prev_country"), "minutes_since",
        )
    )


# JSON value types as reported for a VARIANT value, mapped to the JSON type names.
def json_type(schema_text: Column) -> Column:
    return (
        F.when(schema_text == "STRING", "string")
        .when(schema_text == "BOOLEAN", "boolean")
        .when(schema_text == "VOID", "null")
        .when(schema_text.startswith("OBJECT"), "object")
        .when(schema_text.startswith("ARRAY"), "array")
        .when(schema_text.isNotNull(), "number")
    )


def _payload_object(payload: Column) -> tuple[Column, Column]:
    """(parsed VARIANT, is a valid JSON object) for a payload string."""
    v = F.try_parse_json(payload)
    return v, F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _string_list(path: str) -> Column:
    """The list of strings at ``path`` of the VARIANT ``v``, empty ones included; else null."""
    kind = F.schema_of_variant(F.variant_get(F.col("v"), path, "variant"))
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(F.col("v"), path, "array<string>"))


def event_payload_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Typed columns from each event's JSON payload; malformed payloads give nulls."""
    ev = distinct_events(Tables(spark, root).app_events, ["payload"])
    v, ok = _payload_object(F.col("payload"))
    ev = ev.select("event_id", ok.alias("payload_ok"), F.when(ok, v).alias("v"))

    def typed(path: str, want: str) -> Column:
        x = F.variant_get(F.col("v"), path, "variant")
        return F.when(F.schema_of_variant(x) == want, F.try_variant_get(F.col("v"), path, "string"))

    ms_raw = F.variant_get(F.col("v"), "$.ms", "variant")
    ms_type = F.schema_of_variant(ms_raw)
    ms_text = F.try_variant_get(F.col("v"), "$.ms", "string")
    ms = (
        F.when(ms_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(F.col("v"), "$.ms", "bigint"))
        .when((ms_type == "STRING") & ms_text.rlike(r"^-?[0-9]+$"), ms_text.try_cast("bigint"))
    )
    amt_raw = F.variant_get(F.col("v"), "$.amount", "variant")
    amt_type = F.schema_of_variant(amt_raw)
    amt_text = F.try_variant_get(F.col("v"), "$.amount", "string")
    amount = (
        F.when(amt_type == "STRING", F.when(amt_text.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"), F.trim(amt_text)))
        .when(amt_type.isNotNull() & ~amt_type.isin("STRING", "BOOLEAN", "VOID") & ~amt_type.startswith("OBJECT")
              & ~amt_type.startswith("ARRAY"), amt_text)
    ).try_cast("decimal(18,2)")
    ab = _string_list("$.ab")
    return ev.select(
        "event_id",
        "payload_ok",
        typed("$.screen", "STRING").alias("screen"),
        typed("$.app.ver", "STRING").alias("app_ver"),
        typed("$.app.os", "STRING").alias("app_os"),
        ms.alias("ms"),
        amount.alias("amount"),
        ab.alias("ab"),
    )


# A JSON string, or a number outside strings.
STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][-+0-9.eE]*)'
# A number that was turned into a string, as it appears in nested JSON text.
MARKED_NUMBER = r'"\\u0001([^"]*)"'


def _numbers_as_strings(payload: Column) -> Column:
    """JSON text with every number as a string that starts with the control character 1.

    Valid JSON holds no bare control characters, so they can mark what was matched: two stand
    after a string, one on each side of a number.
    """
    marked = F.regexp_replace(F.regexp_replace(payload, STRING_OR_NUMBER, "$1\x01$2\x01"), "\x01\x01", "")
    return F.regexp_replace(marked, "\x01([^\x01]*)\x01", r'"\\u0001$1"')


def payload_entries(events: DataFrame) -> DataFrame:
    """(event_id, received_at, key, value_type, value_text) per top-level payload key.

    The VARIANT parse gives each value's JSON type; the text comes from a map parse,
    which keeps nested members in their original order. Parsers rewrite numbers (``12.50``
    becomes ``12.5``), so the map parse sees them as marked strings.
    """
    v, ok = _payload_object(F.col("payload"))
    objs = events.where(ok).select(
        "event_id",
        "received_at",
        F.from_json("payload", "map<string,variant>").alias("mv"),
        F.from_json(_numbers_as_strings(F.col("payload")), "map<string,string>").alias("mt"),
    )
    kv = objs.select("event_id", "received_at", "mt", F.explode("mv").alias("key", "val"))
    vtype = json_type(F.schema_of_variant(F.col("val")))
    own = F.element_at(F.col("mt"), F.col("key"))
    text = (
        F.when(vtype == "null", None)
        .when(vtype == "number", F.substring(own, 2, F.length(own)))
        .when(vtype.isin("object", "array"), F.regexp_replace(own, MARKED_NUMBER, "$1"))
        .otherwise(own)
    )
    return kv.select("event_id", "received_at", "key", vtype.alias("value_type"), text.alias("value_text"))


def payload_key_values(spark: SparkSession, root: str) -> DataFrame:
    """Key/value rows of each event's JSON payload with the JSON type of each value."""
    ev = distinct_events(Tables(spark, root).app_events, ["received_at", "payload"])
    return payload_entries(ev).select("event_id", "key", "value_type", "value_text")


def payload_key_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per receipt day and payload key: frequency, share, JSON types, and first sighting."""
    ev = distinct_events(Tables(spark, root).app_events, ["received_at", "payload"])
    _, ok = _payload_object(F.col("payload"))
    per_day = ev.where(ok).groupBy(F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("_n_day"))
    kv = payload_entries(ev).withColumn("day", F.to_date("received_at"))
    g = kv.groupBy("day", "key").agg(
        F.count_distinct("event_id").alias("n_events"), F.count_distinct("value_type").cast("int").alias("n_types")
    )
    first_day = F.min("day").over(Window.partitionBy("key"))
    return g.join(F.broadcast(per_day), "day").select(
        "day", "key", "n_events", (F.col("n_events") / F.col("_n_day")).alias("share"), "n_types", (F.col("day") == first_day).alias("new_key")
    )


def timing_position_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean render time per event type and step position (element-wise array mean)."""
    ev = distinct_events(Tables(spark, root).app_events, ["event_type", "timings"])
    x = ev.select("event_type", F.posexplode("timings").alias("p", "ms"))
    return x.groupBy("event_type", (F.col("p") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("ms").alias("mean_ms")
    )


# Ordered steps of the transfer funnel.
FUNNEL_STEPS = ["login", "view_balance", "transfer_start", "transfer_submit"]


def app_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily devices reaching each step of login -> view_balance -> transfer_start ->
    transfer_submit in order (non-decreasing event_time, greedy earliest match).

    Each step is a grouped minimum over the step's events no earlier than the previous
    step's time, joined on (device, day); the joins share that key, so the partitioning
    is reused and no device-day is ever collected into a list.
    """
    events = distinct_events(Tables(spark, root).app_events, ["device_id", "event_type", "event_time"])
    ev = events.where(F.col("event_type").isin(*FUNNEL_STEPS)).withColumn("day", F.to_date("event_time"))
    keys = ["device_id", "day"]
    reached = ev.where(F.col("event_type") == FUNNEL_STEPS[0]).groupBy(*keys).agg(F.min("event_time").alias("t1"))
    for k, step in enumerate(FUNNEL_STEPS[1:], start=2):
        prev = f"t{k - 1}"
        nxt = (
            ev.where(F.col("event_type") == step)
            .join(reached.select(*keys, prev).where(F.col(prev).isNotNull()), keys)
            .where(F.col("event_time") >= F.col(prev))
            .groupBy(*keys)
            .agg(F.min("event_time").alias(f"t{k}"))
        )
        reached = reached.join(nxt, keys, "left")
    counts = reached.groupBy("day").agg(*[F.count(f"t{k}").alias(f"n{k}") for k in range(1, 5)])
    steps = F.array(*[F.struct(F.lit(k).alias("step"), F.lit(s).alias("step_name"), F.col(f"n{k}").alias("n_devices"))
                      for k, s in enumerate(FUNNEL_STEPS, start=1)])
    return counts.select("day", F.explode(steps).alias("s")).select("day", "s.step", "s.step_name", "s.n_devices")


def experiment_readout(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Transfer conversion of the devices that saw each A/B label, against other tested devices.

    A device counts from its first sight of a label and converts with a submitted transfer within
    ``days``. The others are judged from their first sight of any label: their numbers are those of
    all tested devices less the ones that saw this label.
    """
    events = distinct_events(Tables(spark, root).app_events, ["device_id", "event_type", "event_time", "payload"])
    parsed, ok = _payload_object(F.col("payload"))
    labels = F.explode(_string_list("$.ab")).alias("label")
    seen = events.select("device_id", "event_time", F.when(ok, parsed).alias("v")).select("device_id", "event_time", labels).where("label IS NOT NULL")
    exposed = seen.groupBy("device_id", "label").agg(F.min("event_time").alias("since"))
    tested = exposed.groupBy("device_id").agg(F.min("since").alias("since")).withColumn("label", F.lit(None).cast("string"))
    submits = events.where(F.col("event_type") == "transfer_submit").select("device_id", F.col("event_time").alias("at"))
    in_time = (F.col("at") >= F.col("since")) & (F.col("at") < F.col("since") + F.expr(f"INTERVAL {int(days)} DAYS"))
    judged = (
        exposed.unionByName(tested)
        .join(submits, "device_id", "left")
        .groupBy("device_id", "label")
        .agg(F.coalesce(F.max(in_time.cast("int")), F.lit(0)).alias("converted"))
    )
    anyhow = judged.where("label IS NULL").select("device_id", F.col("converted").alias("anyhow"))
    everyone = anyhow.agg(F.count(F.lit(1)).alias("n"), F.sum("anyhow").alias("c"))
    n_all, c_all = everyone.select("n").scalar(), everyone.select("c").scalar()
    per = judged.where("label IS NOT NULL").join(anyhow, "device_id").groupBy("label").agg(
        F.count(F.lit(1)).alias("n_devices"),
        F.sum("converted").alias("n_converted"),
        (n_all - F.count(F.lit(1))).alias("rest_devices"),
        (c_all - F.sum("anyhow")).alias("rest_converted"),
    )
    own, rest = F.col("n_converted") / F.col("n_devices"), F.try_divide("rest_converted", "rest_devices")
    p = (F.col("n_converted") + F.col("rest_converted")) / (F.col("n_devices") + F.col("rest_devices"))
    spread = F.sqrt(p * (1 - p) * (1 / F.col("n_devices") + F.try_divide(F.lit(1), "rest_devices")))
    return per.select(
        "label", "n_devices", "n_converted", own.alias("conversion_rate"), "rest_devices", "rest_converted", rest.alias("rest_rate"),
        F.try_divide(own - rest, spread).alias("z"),
    )


EXPERIMENT_READOUT_SQL = """
WITH e AS (SELECT * FROM app_events QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p FROM e),
l AS (SELECT device_id, event_time, unnest(CAST(json_extract(p, '$.ab') AS VARCHAR[])) AS label FROM j
      WHERE json_type(p, '$.ab') = 'ARRAY' AND len(list_filter(json_extract(p, '$.ab[*]'), lambda x: json_type(x) NOT IN ('VARCHAR', 'NULL'))) = 0),
x AS (SELECT device_id, label, MIN(event_time) AS t FROM l WHERE label IS NOT NULL GROUP BY ALL),
a AS (SELECT device_id, MIN(t) AS t FROM x GROUP BY ALL),
s AS (SELECT device_id, event_time AS done_at FROM e WHERE event_type = 'transfer_submit'),
cx AS (SELECT x.*, EXISTS (SELECT 1 FROM s WHERE s.device_id = x.device_id AND done_at >= t AND done_at < t + INTERVAL 7 DAY) AS c FROM x),
ca AS (SELECT a.*, EXISTS (SELECT 1 FROM s WHERE s.device_id = a.device_id AND done_at >= t AND done_at < t + INTERVAL 7 DAY) AS c FROM a),
g AS (SELECT label, COUNT(*) AS n, COUNT(*) FILTER (WHERE c) AS k,
             (SELECT COUNT(*) FROM ca WHERE device_id NOT IN (SELECT device_id FROM x y WHERE y.label = cx.label)) AS rn,
             (SELECT COUNT(*) FROM ca WHERE c AND device_id NOT IN (SELECT device_id FROM x y WHERE y.label = cx.label)) AS rk
      FROM cx GROUP BY label)
SELECT label, n, k, k / n, rn, rk, CASE WHEN rn > 0 THEN rk / rn END,
       CASE WHEN rn > 0 AND k + rk > 0 AND k + rk < n + rn
            THEN (k / n - rk / rn) / sqrt(((k + rk) / (n + rn)) * (1 - (k + rk) / (n + rn)) * (1 / n + 1 / rn)) END
FROM g
"""


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per device, sessions of events less than ``gap_minutes`` apart (a gap of exactly
    ``gap_minutes`` starts a new session): device_id, session_start, last_event_at,
    n_events, n_logins.

    The previous event and the running session number are both computed per device and
    day with carries between days, so a device with a large share of the events is
    spread over its days instead of being one sorted partition.
    """
    order = ["event_time", "event_id"]
    day = F.to_date("event_time")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    s = bucketed_previous(events, ["device_id"], day, order, [])
    new = F.coalesce(F.col("_prev.event_time") + gap <= F.col("event_time"), F.lit(True))
    s = s.withColumn("_new", new.cast("int")).drop("_prev")
    s = bucketed_running(s, ["device_id"], day, order, "_new")
    return s.groupBy("device_id", F.col("_cum").alias("_sid")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("last_event_at"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_distinct(F.when(F.col("event_type") == "login", F.col("event_id"))).alias("n_logins"),
    ).drop("_sid")


def session_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Sessions (30-minute gap) summarized per day of session start."""
    s = sessions(distinct_events(Tables(spark, root).app_events, SESSION_COLUMNS))
    dur = (F.unix_micros(F.col("last_event_at").cast("timestamp")) - F.unix_micros(F.col("session_start").cast("timestamp"))) / 1e6
    timed = s.withColumn("duration_s", dur).withColumn("day", F.to_date("session_start"))
    stats = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_distinct("device_id").alias("n_devices"),
        F.avg("n_events").alias("avg_events"),
        F.max("duration_s").alias("max_duration_s"),
    )
    return stats.join(grouped_median(timed, "day", "duration_s"), "day").select(
        "day", "n_sessions", "n_devices", "avg_events", F.col("median").alias("median_duration_s"), "max_duration_s"
    )


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Most sessions open at one instant per day, and the first instant reaching it.

    Sessions are clipped to each day they touch and turned into +1/-1 events (starts
    before ends at the same instant, as intervals are closed). The running count per
    day is split by hour, with carries between hours, so a busy day is not one sort.
    """
    s = sessions(distinct_events(Tables(spark, root).app_events, SESSION_COLUMNS)).select("session_start", "last_event_at")
    days = s.select(
        "session_start", "last_event_at",
        F.explode(F.sequence(F.to_date("session_start"), F.to_date("last_event_at"))).alias("day"),
    )
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = day_start + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND")
    clipped = days.select(
        "day", F.greatest("session_start", day_start).alias("a"), F.least("last_event_at", day_end).alias("b")
    )
    deltas = clipped.select("day", F.col("a").alias("t"), F.lit(0).alias("kind"), F.lit(1).alias("d")).unionByName(
        clipped.select("day", F.col("b").alias("t"), F.lit(1).alias("kind"), F.lit(-1).alias("d"))
    )
    hour = F.date_trunc("hour", F.col("t"))
    run = bucketed_running(deltas, ["day"], hour, ["t", "kind"], "d")
    best = F.max(F.struct(F.col("_cum").alias("open"), (-F.unix_micros(F.col("t").cast("timestamp"))).alias("neg_t"), F.col("t")))
    return run.groupBy("day").agg(best.alias("_b")).select("day", F.col("_b.open").cast("long").alias("peak"), F.col("_b.t").alias("peak_at"))


def shared_device_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked through shared devices, grouped into connected clusters."""
    edges = (
        Tables(spark, root).app_events.where(F.col("account_id").isNotNull()).select("account_id", "device_id").distinct()
    )
    labels = connected_components(edges, "account_id", "device_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    devices = edges.join(labels, "account_id").groupBy("cluster_id").agg(F.count_distinct("device_id").alias("n_devices"))
    return labels.join(sizes, "cluster_id").join(devices, "cluster_id").select("account_id", "cluster_id", "cluster_size", "n_devices")


def last_app_event_before_entry(spark: SparkSession, root: str) -> DataFrame:
    """For each booked entry, the account's latest app event at or before booking time
    (ties on event_time: greatest event_id), with no look-back limit (as-of join)."""
    from tessera.operators.joins import asof_join
    from tessera.plans.ledger import booked_entries

    entries = booked_entries(spark, root, ["entry_id", "account_id", "booked_at"])
    ev = (
        Tables(spark, root).app_events.where(F.col("account_id").isNotNull())
        .select("account_id", "event_id", "event_type", "event_time")
        .dropDuplicates(["event_id"])
    )
    return asof_join(
        entries, ev, ["account_id"], "booked_at", "event_time", ["event_id", "event_type"], prefer=[F.col("event_id")]
    ).select("entry_id", "account_id", "booked_at", "event_id", "event_type", "event_time")


# Reference SQL (DuckDB dialect): brute-force as-of match of entries to app events.
LAST_APP_EVENT_BEFORE_ENTRY_SQL = """
WITH clean AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
    FROM ledger_entries) WHERE rn = 1 AND status = 'booked'
),
ev AS (SELECT DISTINCT account_id, event_id, event_type, event_time FROM app_events WHERE account_id IS NOT NULL),
m AS (
  SELECT c.entry_id, ev.event_id, ev.event_type, ev.event_time,
         ROW_NUMBER() OVER (PARTITION BY c.entry_id ORDER BY ev.event_time DESC, ev.event_id DESC) AS k
  FROM clean c JOIN ev ON ev.account_id = c.account_id AND ev.event_time <= c.booked_at
)
SELECT c.entry_id, c.account_id, c.booked_at, m.event_id, m.event_type, m.event_time
FROM clean c LEFT JOIN m ON c.entry_id = m.entry_id AND m.k = 1
"""


_IP_NUMBER_SQL = """
  CASE WHEN regexp_full_match(trim(client_ip, ' \t\n\r'), '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
        AND CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 1) AS INTEGER) <= 255
        AND CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 2) AS INTEGER) <= 255
        AND CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 3) AS INTEGER) <= 255
        AND CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 4) AS INTEGER) <= 255
       THEN CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 1) AS BIGINT) * 16777216
          + CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 2) AS BIGINT) * 65536
          + CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 3) AS BIGINT) * 256
          + CAST(split_part(trim(client_ip, ' \t\n\r'), '.', 4) AS BIGINT) END
"""

# Reference SQL (DuckDB dialect): events located by a brute-force range join.
EVENT_IP_GEOLOCATION_SQL = """
WITH ev AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events) WHERE rn = 1),
n AS (SELECT event_id, client_ip, """ + _IP_NUMBER_SQL + """ AS ip_num FROM ev)
SELECT n.event_id, n.client_ip, n.ip_num, arg_min(b.block_id, b.block_id) AS block_id,
       arg_min(b.country, b.block_id) AS country, arg_min(b.city, b.block_id) AS city
FROM n LEFT JOIN ip_blocks b ON n.ip_num BETWEEN b.ip_from AND b.ip_to
GROUP BY n.event_id, n.client_ip, n.ip_num
"""

LOGIN_STREAKS_SQL = """
WITH d AS (SELECT account_id, CAST(event_time AS DATE) AS day, COUNT(DISTINCT event_id) AS n
           FROM app_events WHERE event_type = 'login' AND account_id IS NOT NULL GROUP BY ALL),
g AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT account_id, MIN(day) AS streak_start, MAX(day) AS streak_end,
       CAST(MAX(day) - MIN(day) + 1 AS INTEGER) AS n_days, SUM(n) AS n_logins
FROM g GROUP BY account_id, grp
"""

DAILY_ACTIVE_ACCOUNTS_SQL = """
WITH d AS (SELECT DISTINCT account_id, CAST(event_time AS DATE) AS day
           FROM app_events WHERE event_type = 'login' AND account_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day,
       (SELECT COUNT(DISTINCT account_id) FROM d WHERE d.day = cal.day) AS dau,
       (SELECT COUNT(DISTINCT account_id) FROM d WHERE d.day BETWEEN cal.day - 6 AND cal.day) AS wau,
       (SELECT COUNT(DISTINCT account_id) FROM d WHERE d.day BETWEEN cal.day - 27 AND cal.day) AS mau
FROM cal
"""

IMPOSSIBLE_TRAVEL_LOGINS_SQL = """
WITH ev AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM app_events)
            WHERE rn = 1 AND event_type = 'login' AND account_id IS NOT NULL),
n AS (SELECT event_id, account_id, event_time, """ + _IP_NUMBER_SQL + """ AS ip_num FROM ev),
loc AS (SELECT n.event_id, n.account_id, n.event_time, arg_min(b.country, b.block_id) AS country
        FROM n JOIN ip_blocks b ON n.ip_num BETWEEN b.ip_from AND b.ip_to GROUP BY ALL),
p AS (SELECT *, LAG(event_id) OVER w AS prev_event_id, LAG(country) OVER w AS prev_country, LAG(event_time) OVER w AS prev_time
      FROM loc WINDOW w AS (PARTITION BY account_id ORDER BY event_time, event_id))
SELECT event_id, account_id, event_time, country, prev_event_id, prev_country,
       (epoch_us(event_time) - epoch_us(prev_time)) / 60e6 AS minutes_since
FROM p WHERE prev_country <> country AND (epoch_us(event_time) - epoch_us(prev_time)) / 60e6 <= 120
"""
