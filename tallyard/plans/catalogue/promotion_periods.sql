WITH kept AS (
    SELECT *, coalesce(ends_at, 'infinity') AS reach FROM promotions WHERE ends_at IS NULL OR ends_at > starts_at
), openings AS (
    SELECT DISTINCT sku, starts_at AS period_start
    FROM kept p
    WHERE NOT EXISTS (SELECT 1 FROM kept WHERE sku = p.sku AND starts_at < p.starts_at AND reach >= p.starts_at)
)
SELECT kept.sku, period_start, nullif(max(reach), 'infinity') AS period_end, count(*) AS promo_count,
       max(percent_off) AS max_percent_off
FROM kept
ASOF JOIN openings ON kept.sku = openings.sku AND starts_at >= period_start
GROUP BY ALL
