"""Jobs over login attempts (``logins``: seq, userId, ip, flag, eventTime as epoch-second text).

A row is an event when it has a user and an integer event time ``t``; other rows are left
out and break nothing. A failure has flag exactly ``fail`` and a success exactly ``success``
(case and spaces count). A user's events are ordered by ``(t, seq)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import YEAR_1, YEAR_9999_END, epoch_text_to_time
from tidewater.functions.util import floor_div
from tidewater.operators.ordered import even_blocks, exclusive_prefix
from tidewater.operators.patterns import FAIL, SUCCESS, adjacent_pairs, event_sequences, failure_alerts, login_events
from tidewater.plans.oracle import ts_from_s
from tidewater.sources.tables import read_table

LOGIN_COLUMNS = ["seq", "userId", "ip", "flag", "eventTime"]


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logins")


def epoch_text_to_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login's event-time text as a timestamp (null unless it is an integer)."""
    return logins(spark, data_dir).select("seq", "eventTime", epoch_text_to_time("eventTime").alias("t"))


# DuckDB statement of the event rule: integer epoch seconds after trimming white space.
LOGIN_EVENTS_SQL = r"""
SELECT *, TRY_CAST(regexp_extract(eventTime, '^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$', 1) AS BIGINT) AS t
FROM logins
"""

EPOCH_TEXT_TO_TIME_SQL = f"SELECT seq, eventTime, {ts_from_s('t')} AS t FROM ({LOGIN_EVENTS_SQL})"


def login_fail_pairs(
    spark: SparkSession, data_dir: str, within_seconds: int = 5, block_seconds: int | None = None
) -> DataFrame:
    """First events of two strictly consecutive failed logins of a user less than ``within_seconds`` apart."""
    events = login_events(logins(spark, data_dir))
    failure = F.col("flag") == FAIL
    return adjacent_pairs(
        events,
        key="userId",
        t="t",
        tie="seq",
        first=failure,
        second=failure,
        within=within_seconds,
        keep=LOGIN_COLUMNS,
        block_seconds=block_seconds,
    )


def _pairs_sql(within: int) -> str:
    return f"""
WITH e AS (SELECT * FROM ({LOGIN_EVENTS_SQL}) WHERE userId IS NOT NULL AND t IS NOT NULL),
n AS (
  SELECT *, lead(flag) OVER w AS nflag, lead(t) OVER w AS nt, lead(seq) OVER w AS nseq FROM e
  WINDOW w AS (PARTITION BY userId ORDER BY t, seq)
)
SELECT seq, userId, ip, flag, eventTime FROM n
WHERE nseq IS NOT NULL AND flag IS NOT DISTINCT FROM 'fail' AND nflag IS NOT DISTINCT FROM 'fail' AND nt - t < {within}
"""


LOGIN_FAIL_PAIRS_SQL = _pairs_sql(5)


def login_fail_alerts(
    spark: SparkSession, data_dir: str, failures: int = 3, within_seconds: int = 5, block_seconds: int = 86_400
) -> DataFrame:
    """Alerts at ``t0 + within`` for failures at ``t0`` followed, within the span, by enough failures and no success."""
    events = login_events(logins(spark, data_dir))
    return failure_alerts(
        events,
        key="userId",
        t="t",
        failure=F.col("flag") == FAIL,
        success=F.col("flag") == SUCCESS,
        n=failures,
        within=within_seconds,
        block_seconds=block_seconds,
    )


def login_fail_address_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client address and UTC day: failed logins, the accounts they hit, and those entered afterwards.

    An account counts as entered if it also has a success from the address on that day, at or after
    its first failure there. Counts are gathered per address, day and account first, so an address
    that tries very many accounts is spread over tasks. Times outside the years 1 to 9999 are no events.
    """
    events = login_events(logins(spark, data_dir)).where(F.col("ip").isNotNull() & F.col("t").between(YEAR_1, YEAR_9999_END))
    failed, entered = F.col("flag") == FAIL, F.col("flag") == SUCCESS
    day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div("t", 86_400).cast("int"))
    accounts = events.groupBy("ip", day.alias("day"), "userId").agg(
        F.count(F.when(failed, 1)).alias("failures"),
        F.min(F.when(failed, F.col("t"))).alias("first_failure"),
        F.max(F.when(entered, F.col("t"))).alias("last_success"),
    )
    return accounts.where("failures > 0").groupBy("ip", "day").agg(
        F.sum("failures").alias("failures"),
        F.count("*").alias("failed_users"),
        F.count(F.when(F.col("last_success") >= F.col("first_failure"), 1)).alias("entered_users"),
    )


LOGIN_FAIL_ADDRESS_DAYS_SQL = f"""
WITH e AS (
  SELECT ip, userId, flag, t, CAST(make_timestamp(t * 1000000) AS DATE) AS day FROM ({LOGIN_EVENTS_SQL})
  WHERE ip IS NOT NULL AND userId IS NOT NULL AND t BETWEEN {YEAR_1} AND {YEAR_9999_END}
), u AS (
  SELECT ip, day, userId, count(*) FILTER (WHERE flag = 'fail') AS f, min(t) FILTER (WHERE flag = 'fail') AS first_f,
         max(t) FILTER (WHERE flag = 'success') AS last_s
  FROM e GROUP BY ip, day, userId
)
SELECT ip, day, CAST(sum(f) AS BIGINT) AS failures, count(*) AS failed_users,
       count(*) FILTER (WHERE last_s >= first_f) AS entered_users
FROM u WHERE f > 0 GROUP BY ip, day
"""


def _alerts_sql(n: int, within: int) -> str:
    return f"""
WITH e AS (SELECT * FROM ({LOGIN_EVENTS_SQL}) WHERE userId IS NOT NULL AND t IS NOT NULL),
c AS (
  SELECT userId, t, flag,
    sum(CASE WHEN flag = 'fail' THEN 1 ELSE 0 END) OVER w AS failures,
    sum(CASE WHEN flag = 'success' THEN 1 ELSE 0 END) OVER w AS successes
  FROM e WINDOW w AS (PARTITION BY userId ORDER BY t RANGE BETWEEN CURRENT ROW AND {within - 1} FOLLOWING)
)
SELECT DISTINCT userId, {ts_from_s('t')} AS first_fail_time, {ts_from_s(f't + {within}')} AS alert_time,
       CAST(failures AS BIGINT) AS failures
FROM c WHERE flag = 'fail' AND failures >= {n} AND successes = 0
"""


LOGIN_FAIL_ALERTS_SQL = _alerts_sql(3, 5)


def shown_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events in the years 1 to 9999."""
    return login_events(logins(spark, data_dir)).where(F.col("t").between(YEAR_1, YEAR_9999_END))


def login_break_ins(
    spark: SparkSession, data_dir: str, flags: Sequence[str] = (FAIL, FAIL, FAIL, SUCCESS), within_seconds: int = 5
) -> DataFrame:
    """Logins that look guessed: a success right after three failures of the user, all within a few seconds."""
    steps = [F.col("flag") == flag for flag in flags]
    found = event_sequences(shown_logins(spark, data_dir), "userId", "t", "seq", steps, within_seconds, ["seq", "t"])
    return found.select(
        "seq",
        "userId",
        "ip",
        F.timestamp_seconds("t").alias("success_time"),
        F.col("first.seq").alias("first_fail_seq"),
        F.timestamp_seconds("first.t").alias("first_fail_time"),
    )


_SHOWN_LOGINS = f"SELECT * FROM ({LOGIN_EVENTS_SQL}) WHERE userId IS NOT NULL AND t BETWEEN {YEAR_1} AND {YEAR_9999_END}"

LOGIN_BREAK_INS_SQL = f"""
WITH n AS (
  SELECT *, lag(flag, 1) OVER w AS f3, lag(flag, 2) OVER w AS f2, lag(flag, 3) OVER w AS f1,
         lag(seq, 3) OVER w AS seq1, lag(t, 3) OVER w AS t1
  FROM ({_SHOWN_LOGINS}) WINDOW w AS (PARTITION BY userId ORDER BY t, seq)
)
SELECT seq, userId, ip, {ts_from_s('t')} AS success_time, seq1 AS first_fail_seq, {ts_from_s('t1')} AS first_fail_time
FROM n WHERE flag = 'success' AND f1 = 'fail' AND f2 = 'fail' AND f3 = 'fail' AND t - t1 < 5
"""


def login_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins from an address that the user had never logged in from, but for the user's first login.

    Only the first login of each user and address is ranked. A user with very many addresses is
    ranked in blocks.
    """
    known = shown_logins(spark, data_dir).where((F.col("flag") == SUCCESS) & F.col("ip").isNotNull())
    first = known.groupBy("userId", "ip").agg(F.min(F.struct("t", "seq")).alias("at")).select("userId", "ip", "at.*")
    blocks = even_blocks(first, ["userId"], ["t", "seq"])
    ranked = exclusive_prefix(first, ["userId"], ["t", "seq"], blocks, {"known_addresses": ("ip", "count")})
    return ranked.where("known_addresses > 0").select(
        "seq", "userId", "ip", F.timestamp_seconds("t").alias("login_time"), "known_addresses"
    )


LOGIN_NEW_ADDRESSES_SQL = f"""
WITH s AS (SELECT * FROM ({_SHOWN_LOGINS}) WHERE flag = 'success' AND ip IS NOT NULL),
a AS (SELECT *, row_number() OVER (PARTITION BY userId, ip ORDER BY t, seq) AS n FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY t, seq) - 1 AS known FROM a WHERE n = 1)
SELECT seq, userId, ip, {ts_from_s('t')} AS login_time, known AS known_addresses FROM r WHERE known > 0
"""
