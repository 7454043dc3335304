-- Each category's offers, stock and potential revenue at the end of each day that has records.
-- uses: valid_records
WITH dated AS (
    SELECT *, CAST(make_timestamp(epoch_us(seen_at)) AS DATE) AS day FROM valid_records
), so_far AS (
    SELECT snapshot_date, host, upc, category_name, seen_at, record_id, total_price, stock
    FROM (SELECT DISTINCT day AS snapshot_date FROM dated)
    JOIN dated ON day <= snapshot_date
), latest AS (
    SELECT snapshot_date, host, upc, stock, CAST(total_price AS DECIMAL(24, 2)) * stock AS revenue
    FROM so_far
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, host, upc ORDER BY seen_at DESC, record_id DESC
    ) = 1
)
SELECT
    snapshot_date,
    category_name,
    count(*) AS offers,
    count(*) FILTER (stock = 0) AS sold_out,
    CAST(sum(stock) AS BIGINT) AS units,
    CAST(sum(revenue) AS DECIMAL(34, 2)) AS stock_value,
    CAST(max(revenue) AS DECIMAL(24, 2)) AS top_revenue
FROM latest
JOIN (SELECT DISTINCT snapshot_date, host, upc, category_name FROM so_far)
    USING (snapshot_date, host, upc)
GROUP BY ALL
