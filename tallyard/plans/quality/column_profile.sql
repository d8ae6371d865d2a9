WITH numbers AS (
    SELECT column_name, CASE WHEN isfinite(cell) THEN cell + 0.0 END AS v
    FROM (SELECT COLUMNS(* EXCLUDE (l_returnflag, l_linestatus, l_shipdate))::DOUBLE FROM lineitem)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT 'l_returnflag' AS column_name, l_returnflag AS v, l_returnflag AS shown FROM lineitem
    UNION ALL SELECT 'l_linestatus', l_linestatus, l_linestatus FROM lineitem
    UNION ALL SELECT 'l_shipdate', l_shipdate::VARCHAR, strftime(l_shipdate, '%Y-%m-%d %H:%M:%S') FROM lineitem
), figures AS (
    SELECT column_name, count(*) AS cells, count(v) AS filled, count(DISTINCT v) AS different,
           min(v) AS min_number, max(v) AS max_number,
           list_sort(list(v))[ceil(0.25 * count(v))::BIGINT] AS p25,
           list_sort(list(v))[ceil(0.5 * count(v))::BIGINT] AS p50,
           list_sort(list(v))[ceil(0.75 * count(v))::BIGINT] AS p75
    FROM numbers
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(*) AS cells, count(v) AS filled, count(DISTINCT v) AS different,
           min(shown) AS min_text, max(shown) AS max_text
    FROM texts
    GROUP BY column_name
)
SELECT column_name, coalesce(cells, 0) AS row_count, coalesce(cells - filled, 0) AS null_count,
       coalesce(different, 0) AS distinct_count, min_number, max_number, p25, p50, p75, min_text, max_text
FROM (DESCRIBE lineitem)
LEFT JOIN figures USING (column_name)
