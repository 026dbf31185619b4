-- uses: traded_decisions
WITH moments AS (
    SELECT run_id, bar_time, sum(trade_pnl) AS result,
        sum(sum(trade_pnl)) OVER (PARTITION BY run_id ORDER BY bar_time) AS equity
    FROM traded_decisions GROUP BY run_id, bar_time
), falls AS (
    SELECT *, greatest(0, max(equity) OVER (PARTITION BY run_id ORDER BY bar_time)) - equity AS fall
    FROM moments
), daily AS (
    SELECT run_id, sum(result) AS result, max(fall) AS fall
    FROM falls GROUP BY run_id, bar_time::DATE
)
SELECT run_id, count(*) AS n_days, avg(result) AS mean_daily, stddev_samp(result) AS std_daily,
    min(result) AS worst_day, max(fall) AS max_drawdown
FROM daily
GROUP BY run_id
