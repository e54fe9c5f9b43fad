"""Jobs over the log of copy attempts: current state, resume plans and audits.

The log holds one row per attempt, with copies of some rows (``attempt_id``
equal means the rows are equal). "Latest attempt" is the greatest
(started_at, attempt_id); it is found with ``max`` over a struct, an
aggregation with map-side partial combine, so arrival order does not matter
and a key with many retries does not occupy one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.plans.listing import clean_listing, listed_files
from pomona.tables import load_table


def attempts(log: DataFrame) -> DataFrame:
    """The transfer log with repeated rows removed (one row per attempt_id)."""
    return log.dropDuplicates(["attempt_id"])


def _latest():
    return F.max(F.struct("started_at", "attempt_id", "status", "run_id", "bytes")).alias("latest")


def transfer_status_latest(log: DataFrame) -> DataFrame:
    """Per (direction, object_key): attempts, latest status/run/bytes/start, ever_ok."""
    a = attempts(log)
    return (a.groupBy("direction", "object_key")
            .agg(F.count("*").alias("attempts"), _latest(),
                 F.max((F.col("status") == "ok")).alias("ever_ok"))
            .select("direction", "object_key", "attempts",
                    F.col("latest.status").alias("latest_status"),
                    F.col("latest.run_id").alias("latest_run"),
                    F.col("latest.bytes").alias("latest_bytes"),
                    F.col("latest.started_at").alias("latest_started"),
                    F.coalesce("ever_ok", F.lit(False)).alias("ever_ok")))


TRANSFER_STATUS_LATEST_SQL = """
WITH a AS (SELECT DISTINCT * FROM transfer_log)
SELECT direction, object_key, count(*) AS attempts,
       arg_max_null(status, (started_at, attempt_id)) AS latest_status,
       arg_max_null(run_id, (started_at, attempt_id)) AS latest_run,
       arg_max_null(bytes, (started_at, attempt_id)) AS latest_bytes,
       max(started_at) AS latest_started,
       coalesce(bool_or(status = 'ok'), false) AS ever_ok
FROM a GROUP BY direction, object_key
"""


def transfer_status_latest_job(spark, data_dir: str) -> DataFrame:
    """Per (direction, object_key): attempts, latest status/run/bytes/start, ever_ok.

    Reads the tables stored in ``data_dir``.
    """
    return transfer_status_latest(load_table(spark, data_dir, "transfer_log"))


def copy_resume_plan(listing: DataFrame, log: DataFrame) -> DataFrame:
    """(key, last_status, attempts) for listed files whose latest download did not succeed."""
    downloads = attempts(log.where(F.col("direction") == "download"))
    per_key = (downloads.groupBy(F.col("object_key").alias("key"))
               .agg(F.count("*").alias("attempts"), _latest()))
    keys = listed_files(listing).select("key")
    j = keys.join(per_key, "key", "left")
    status = F.col("latest.status")
    keep = F.col("latest").isNull() | status.isNull() | (status != "ok")
    return j.where(keep).select("key", status.alias("last_status"),
                                F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))


COPY_RESUME_PLAN_SQL = """
WITH k AS (SELECT DISTINCT key FROM object_listing WHERE NOT ends_with(key, '/')),
d AS (SELECT object_key AS key, count(*) AS attempts,
             arg_max_null(status, (started_at, attempt_id)) AS last_status
      FROM (SELECT DISTINCT * FROM transfer_log WHERE direction = 'download') GROUP BY 1)
SELECT k.key, d.last_status, coalesce(d.attempts, 0) AS attempts
FROM k LEFT JOIN d ON d.key = k.key
WHERE d.key IS NULL OR d.last_status IS NULL OR d.last_status <> 'ok'
"""


def copy_resume_plan_job(spark, data_dir: str) -> DataFrame:
    """(key, last_status, attempts) for listed files whose latest download did not succeed.

    Reads the tables stored in ``data_dir``.
    """
    return copy_resume_plan(load_table(spark, data_dir, "object_listing"),
                            load_table(spark, data_dir, "transfer_log"))


def utc_day(column: str) -> F.Column:
    """The UTC calendar date of a timestamp, in any session time zone."""
    days = F.floor(F.unix_micros(column) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(column: str) -> F.Column:
    """A timestamp truncated to the UTC hour, in any session time zone."""
    micros = F.unix_micros(column)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def transfer_daily_volume(log: DataFrame) -> DataFrame:
    """(run_id, direction, day, files, bytes, mean_seconds) of successful copies."""
    ok = attempts(log).where((F.col("status") == "ok") & F.col("finished_at").isNotNull())
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return (ok.groupBy("run_id", "direction", utc_day("finished_at").alias("day"))
            .agg(F.count("*").alias("files"),
                 F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
                 (F.avg(micros) / F.lit(1e6)).alias("mean_seconds")))


TRANSFER_DAILY_VOLUME_SQL = """
SELECT run_id, direction, CAST(finished_at AS DATE) AS day, count(*) AS files,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM (SELECT DISTINCT * FROM transfer_log)
WHERE status = 'ok' AND finished_at IS NOT NULL
GROUP BY ALL
"""


def transfer_daily_volume_job(spark, data_dir: str) -> DataFrame:
    """(run_id, direction, day, files, bytes, mean_seconds) of successful copies.

    Reads the tables stored in ``data_dir``.
    """
    return transfer_daily_volume(load_table(spark, data_dir, "transfer_log"))


def stalled_transfers(log: DataFrame) -> DataFrame:
    """Unfinished attempts with no later successful attempt for the same object and direction."""
    a = attempts(log)
    latest_ok = (a.where(F.col("status") == "ok")
                 .groupBy("direction", "object_key").agg(F.max("started_at").alias("ok_started")))
    open_ = a.where(F.col("finished_at").isNull())
    j = open_.join(latest_ok, ["direction", "object_key"], "left")
    keep = F.col("ok_started").isNull() | (F.col("ok_started") <= F.col("started_at"))
    return j.where(keep).select("attempt_id", "run_id", "direction", "object_key", "started_at")


STALLED_TRANSFERS_SQL = """
WITH a AS (SELECT DISTINCT * FROM transfer_log)
SELECT attempt_id, run_id, direction, object_key, started_at FROM a x
WHERE finished_at IS NULL AND NOT EXISTS (
  SELECT 1 FROM a y WHERE y.direction = x.direction AND y.object_key = x.object_key
    AND y.status = 'ok' AND y.started_at > x.started_at)
"""


def stalled_transfers_job(spark, data_dir: str) -> DataFrame:
    """Unfinished attempts with no later successful attempt for the same object and direction.

    Reads the tables stored in ``data_dir``.
    """
    return stalled_transfers(load_table(spark, data_dir, "transfer_log"))


def transfer_size_audit(log: DataFrame, listing: DataFrame) -> DataFrame:
    """Successful downloads whose byte count is null, differs from the listing, or is unlisted."""
    ok = attempts(log.where((F.col("direction") == "download") & (F.col("status") == "ok")))
    sizes = clean_listing(listing).select(F.col("key").alias("object_key"),
                                         F.col("size").alias("listed_size"))
    j = ok.join(sizes, "object_key", "left")
    bad = (F.col("bytes").isNull() | F.col("listed_size").isNull()
           | (F.col("bytes") != F.col("listed_size")))
    return j.where(bad).select("attempt_id", "object_key", "bytes", "listed_size")


TRANSFER_SIZE_AUDIT_SQL = """
WITH ok AS (SELECT DISTINCT * FROM transfer_log WHERE direction = 'download' AND status = 'ok'),
s AS (SELECT key, arg_max_null(size, (last_modified, size)) AS listed_size
      FROM object_listing GROUP BY key)
SELECT ok.attempt_id, ok.object_key, ok.bytes, s.listed_size
FROM ok LEFT JOIN s ON s.key = ok.object_key
WHERE ok.bytes IS NULL OR s.listed_size IS NULL OR ok.bytes <> s.listed_size
"""


def transfer_size_audit_job(spark, data_dir: str) -> DataFrame:
    """Successful downloads whose byte count is null, differs from the listing, or is unlisted.

    Reads the tables stored in ``data_dir``.
    """
    return transfer_size_audit(load_table(spark, data_dir, "transfer_log"),
                               load_table(spark, data_dir, "object_listing"))
