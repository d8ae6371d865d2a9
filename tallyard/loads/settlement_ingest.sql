WITH split AS (
    SELECT DISTINCT file_name, line_no,
           CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}') THEN list_transform(
               regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
           END AS fields
    FROM settlement_lines
    WHERE line_no <> 1
), checked AS (
    SELECT *, CASE WHEN fields IS NULL THEN 'bad_shape'
                   WHEN fields[1] IS NULL THEN 'no_ref'
                   WHEN NOT regexp_full_match(coalesce(fields[2], ''), '-?[0-9]{1,9}\.[0-9]{2}') THEN 'bad_amount'
                   WHEN try_cast(fields[3] AS DATE) IS NULL OR NOT regexp_full_match(fields[3], '\d{4}-\d\d-\d\d')
                       THEN 'bad_date'
              END AS reason
    FROM split
)
SELECT file_name, line_no, kept[1] AS payment_ref, (kept[2]::DECIMAL(14, 2) * 100)::BIGINT AS amount_cents,
       kept[3]::DATE AS booked_on, kept[4] AS tender, kept[5] AS memo, reason
FROM (SELECT *, CASE WHEN reason IS NULL THEN fields END AS kept FROM checked)
