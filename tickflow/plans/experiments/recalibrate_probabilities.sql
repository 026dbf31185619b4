-- uses: usable_decisions
-- The isotonic fit at a bucket is the greatest, over all spans' starts up to it, of the least
-- share among the spans that reach it.
WITH buckets AS (
    SELECT run_id, floor(1000 * proba_up)::INT AS bucket, count(*) AS n,
        sum(y_true)::BIGINT AS rises
    FROM usable_decisions GROUP BY ALL
), spans AS (
    SELECT b.*, a.bucket AS span_start, sum(b.rises) OVER span / sum(b.n) OVER span AS span_share
    FROM buckets AS a JOIN buckets AS b ON a.run_id = b.run_id AND a.bucket <= b.bucket
    WINDOW span AS (PARTITION BY a.run_id, a.bucket ORDER BY b.bucket)
)
SELECT run_id, bucket, n, rises / n AS up_share, max(least_share) AS calibrated
FROM (
    SELECT *, min(span_share) OVER (PARTITION BY run_id, span_start ORDER BY bucket DESC)
        AS least_share
    FROM spans
)
GROUP BY ALL
