-- How many of each shop's records have each attribute header.
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS host_records
    FROM (SELECT DISTINCT record_id, host, attrs FROM raw_products)
), per_record AS (
    SELECT
        host, host_records,
        entry.k AS header,
        count(*) AS entries,
        bool_or(coalesce(entry.v, '') = '') AS has_blank
    FROM (SELECT *, unnest(attrs) AS entry FROM records)
    WHERE entry.k IS NOT NULL
    GROUP BY record_id, host, host_records, header
)
SELECT
    host, header,
    count(*) AS records,
    count(*) FILTER (entries > 1) AS repeated,
    count(*) FILTER (has_blank) AS without_value,
    host_records,
    header IN ('UPC', 'Price (excl. tax)', 'Tax', 'Availability', 'Number of reviews') AS is_used
FROM per_record
GROUP BY host, header, host_records
