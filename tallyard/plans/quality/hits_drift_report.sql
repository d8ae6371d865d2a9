WITH hits AS (
    SELECT DISTINCT *, received_at < '2024-01-29' AS in_baseline FROM web_hits
), cuts AS (
    SELECT sorted[ceil(k * len(sorted) / 10)::INT] AS cut
    FROM (SELECT list(load_ms ORDER BY load_ms) AS sorted FROM hits WHERE in_baseline AND load_ms IS NOT NULL),
         range(1, 10) AS tenths(k)
), cells AS (
    SELECT in_baseline, date_trunc('week', received_at)::DATE AS week,
           unnest(['hit_type', 'device', 'channel', 'load_ms']) AS column_name,
           unnest([hit_type, device, channel, CASE WHEN load_ms IS NOT NULL THEN below::VARCHAR END]) AS bin
    FROM (SELECT *, (SELECT count(*) FROM cuts WHERE cut < load_ms) AS below FROM hits)
), paired AS (
    SELECT column_name, week_start, bin, count(*) FILTER (NOT in_baseline) AS hits,
           count(*) FILTER (in_baseline) AS base
    FROM (SELECT DISTINCT week AS week_start FROM cells WHERE NOT in_baseline)
    JOIN cells ON in_baseline OR week = week_start
    GROUP BY ALL
), shares AS (
    SELECT *, (hits + 0.5e0) / sum(hits + 0.5e0) OVER side AS p, (base + 0.5e0) / sum(base + 0.5e0) OVER side AS q
    FROM paired
    WINDOW side AS (PARTITION BY column_name, week_start)
)
SELECT column_name, week_start, sum(hits)::BIGINT AS hit_count, count(*) FILTER (base = 0) AS new_bins,
       sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY column_name, week_start
HAVING sum(base) > 0
