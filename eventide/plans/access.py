"""Jobs over raw web access-log lines (``access_lines``).

Lines are parsed by ``eventide.operators.ingest.parse_access_lines``; bad
lines are left out of every count. URLs are keys exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import floor_div, floor_to, hour_start
from eventide.operators.graph import connected_components
from eventide.operators.ingest import good_access, parse_access_lines
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_counts
from eventide.sources.tables import ACCESS_LINES, read_table

URL_WINDOW = "10 minutes"
URL_SLIDE = "5 seconds"
TOP_N = 3


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed requests of the good access-log lines."""
    return good_access(parse_access_lines(read_table(spark, base_dir, ACCESS_LINES)))


def url_counts(reqs: DataFrame, key: str = "url") -> DataFrame:
    return sliding_counts(reqs.select(key, "event_time"), [key], size=URL_WINDOW, slide=URL_SLIDE)


def url_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per url in 10-minute windows sliding every 5 seconds."""
    return url_counts(requests(spark, base_dir))


def top_urls_per_window(spark: SparkSession, base_dir: str, n: int = TOP_N) -> DataFrame:
    """Top n urls by requests per sliding window; ties to the smaller url."""
    ranked = top_n(url_counts(requests(spark, base_dir)), ["window_end_ms"],
                   [F.desc("view_count"), F.asc("url")], n)
    return ranked.select("window_end_ms", "url", "view_count", "rank")


def url_path_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per url path (query string removed) and sliding window."""
    reqs = requests(spark, base_dir).withColumn("path", F.split_part(F.col("url"), F.lit("?"), F.lit(1)))
    return url_counts(reqs, "path")


def url_unique_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct client ips per url and UTC hour, exact."""
    reqs = requests(spark, base_dir)
    per_ip = (reqs.groupBy("url", hour_start(F.col("event_time")).alias("hour_start"), "ip")
              .agg(F.count(F.lit(1)).alias("n")))
    return (per_ip.groupBy("url", "hour_start")
            .agg(F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("clients")))


def top_clients_per_hour(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n ips with the most requests in each UTC hour."""
    reqs = requests(spark, base_dir)
    counts = (reqs.groupBy(hour_start(F.col("event_time")).alias("hour_start"), "ip")
              .agg(F.count(F.lit(1)).alias("requests")))
    ranked = top_n(counts, ["hour_start"], [F.desc("requests"), F.asc("ip")], n)
    return ranked.select("hour_start", "rank", "ip", "requests")


def request_method_counts(spark: SparkSession, base_dir: str, seconds: int = 300) -> DataFrame:
    """Requests per method (as written) in 5-minute tumbling windows."""
    reqs = requests(spark, base_dir)
    return (reqs.groupBy(floor_to(F.col("event_time"), seconds).alias("window_start"), "method")
            .agg(F.count(F.lit(1)).alias("requests")))


def url_traffic_spikes(spark: SparkSession, base_dir: str, seconds: int = 300, history: int = 12,
                       min_requests: int = 10, sigmas: float = 3.0) -> DataFrame:
    """5-minute url windows far above the url's previous hour.

    The baseline is the ``history`` windows just before, absent ones counting
    0; a spike has at least ``min_requests`` and more than mean + 3 population
    standard deviations. Sums are exact integers, so the variance carries no
    cancellation error. Counts are combined per (url, window) first, so the
    ordered window per url only sees one row per 5-minute bucket.
    """
    reqs = requests(spark, base_dir)
    bucket = floor_div(F.unix_seconds(F.col("event_time")), seconds).alias("bucket")
    counts = reqs.groupBy("url", bucket).agg(F.count(F.lit(1)).alias("requests"))
    before = Window.partitionBy("url").orderBy("bucket").rangeBetween(-history, -1)
    s1 = F.coalesce(F.sum("requests").over(before), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("requests") * F.col("requests")).over(before), F.lit(0))
    with_base = counts.select("url", "bucket", "requests", s1.alias("s1"), s2.alias("s2"))
    mean = F.col("s1") / F.lit(float(history))
    variance = (F.lit(history) * F.col("s2") - F.col("s1") * F.col("s1")) / F.lit(float(history * history))
    sd = F.sqrt(F.greatest(variance, F.lit(0.0)))
    scored = with_base.select("url", "bucket", "requests", mean.alias("baseline_mean"),
                              sd.alias("baseline_sd"))
    spikes = scored.where((F.col("requests") >= min_requests)
                          & (F.col("requests") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd")))
    return spikes.select("url", F.timestamp_seconds(F.col("bucket") * seconds).alias("window_start"),
                         "requests", "baseline_mean", "baseline_sd")


def url_response_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answered and failed requests and bytes sent per url and UTC hour.

    Status and size are the ninth and tenth field of a line. Without a three-digit
    status a request was not answered; a size that is no number adds nothing.
    """
    parsed = parse_access_lines(read_table(spark, base_dir, ACCESS_LINES)).where("ok")
    fields = F.split(F.col("value"), " ", -1)
    status, size = F.get(fields, F.lit(8)), F.get(fields, F.lit(9))
    answered = F.coalesce(status.rlike(r"^[1-5][0-9]{2}\z"), F.lit(False))
    sent = F.when(answered & size.rlike(r"^[0-9]{1,12}\z"), size.try_cast("bigint"))
    return parsed.groupBy("url", hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(answered).alias("answered"),
        F.count_if(answered & status.startswith("4")).alias("client_errors"),
        F.count_if(answered & status.startswith("5")).alias("server_errors"),
        F.coalesce(F.sum(sent), F.lit(0)).alias("bytes_sent"))


def user_ip_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known users linked through shared client ips, as connected components."""
    reqs = requests(spark, base_dir).where(F.col("user_id") != F.lit("-"))
    pairs = reqs.select(F.col("user_id").alias("node"), F.col("ip").alias("via")).distinct()
    return connected_components(spark, pairs).select(
        F.col("node").alias("user_id"), "component", "size")


# --- result SQL (DuckDB, tables registered as views under their names) -----

ACCESS_REQUESTS_SQL = r"""
WITH f AS (
  SELECT line_no, value, string_split(value, ' ') AS p FROM access_lines),
t AS (
  SELECT *, regexp_extract(p[4], '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}):([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                           ['d', 'm', 'y', 'hh', 'mi', 'ss']) AS c
  FROM f WHERE len(p) >= 7)
SELECT line_no, p[1] AS ip, p[3] AS user_id,
       TRY_CAST(printf('%s-%s-%s %s:%s:%s', c.y, lpad(c.m, 2, '0'), lpad(c.d, 2, '0'), lpad(c.hh, 2, '0'),
                       lpad(c.mi, 2, '0'), lpad(c.ss, 2, '0')) AS TIMESTAMP) AS event_time,
       p[6] AS method, p[7] AS url
FROM t
WHERE c.y <> '' AND CAST(c.hh AS INT) < 24 AND CAST(c.mi AS INT) < 60 AND CAST(c.ss AS INT) < 60
  AND TRY_CAST(printf('%s-%s-%s %s:%s:%s', c.y, lpad(c.m, 2, '0'), lpad(c.d, 2, '0'), lpad(c.hh, 2, '0'),
                      lpad(c.mi, 2, '0'), lpad(c.ss, 2, '0')) AS TIMESTAMP) IS NOT NULL
"""

URL_TRAFFIC_SQL = f"""
SELECT url, (epoch_us(event_time) // 5000000 + i) * 5000 AS window_end_ms, count(*) AS view_count
FROM ({ACCESS_REQUESTS_SQL}) r, range(1, 121) t(i) GROUP BY ALL
"""

TOP_URLS_PER_WINDOW_SQL = f"""
SELECT window_end_ms, url, view_count,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, url) AS rank
FROM ({URL_TRAFFIC_SQL}) c QUALIFY rank <= 3
"""

URL_PATH_TRAFFIC_SQL = f"""
SELECT split_part(url, '?', 1) AS path, (epoch_us(event_time) // 5000000 + i) * 5000 AS window_end_ms,
       count(*) AS view_count
FROM ({ACCESS_REQUESTS_SQL}) r, range(1, 121) t(i) GROUP BY ALL
"""

URL_UNIQUE_CLIENTS_SQL = f"""
SELECT url, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM ({ACCESS_REQUESTS_SQL}) r GROUP BY ALL
"""

TOP_CLIENTS_PER_HOUR_SQL = f"""
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, ip) AS rank,
       ip, requests
FROM (SELECT make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start, ip,
             count(*) AS requests
      FROM ({ACCESS_REQUESTS_SQL}) r GROUP BY ALL)
QUALIFY rank <= 10
"""

REQUEST_METHOD_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us(event_time) // 300000000 * 300000000) AS window_start, method,
       count(*) AS requests
FROM ({ACCESS_REQUESTS_SQL}) r GROUP BY ALL
"""

URL_TRAFFIC_SPIKES_SQL = f"""
WITH c AS (
  SELECT url, epoch_us(event_time) // 300000000 AS b, count(*) AS requests
  FROM ({ACCESS_REQUESTS_SQL}) r GROUP BY ALL),
s AS (
  SELECT c.url, c.b, c.requests,
         coalesce(sum(p.requests), 0) AS s1, coalesce(sum(p.requests * p.requests), 0) AS s2
  FROM c LEFT JOIN c p ON p.url = c.url AND p.b BETWEEN c.b - 12 AND c.b - 1
  GROUP BY c.url, c.b, c.requests)
SELECT url, make_timestamp(b * 300000000) AS window_start, requests, s1 / 12.0 AS baseline_mean,
       sqrt(greatest((12 * s2 - s1 * s1) / 144.0, 0)) AS baseline_sd
FROM s
WHERE requests >= 10 AND requests > s1 / 12.0 + 3 * sqrt(greatest((12 * s2 - s1 * s1) / 144.0, 0))
"""

URL_RESPONSE_REPORT_SQL = f"""
WITH r AS (SELECT *, string_split(value, ' ') AS p FROM access_lines JOIN ({ACCESS_REQUESTS_SQL}) USING (line_no)),
s AS (SELECT *, coalesce(regexp_full_match(p[9], '[1-5][0-9]{{2}}'), false) AS answered,
             CASE WHEN regexp_full_match(p[10], '[0-9]{{1,12}}') THEN CAST(p[10] AS BIGINT) ELSE 0 END AS size FROM r)
SELECT url, make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS hour_start, count(*) AS requests,
       count(*) FILTER (answered) AS answered, count(*) FILTER (answered AND p[9][1] = '4') AS client_errors,
       count(*) FILTER (answered AND p[9][1] = '5') AS server_errors,
       coalesce(sum(size) FILTER (answered), 0)::BIGINT AS bytes_sent
FROM s GROUP BY ALL
"""
