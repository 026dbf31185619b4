-- uses: traded_decisions
WITH bars AS (
    SELECT run_id, symbol, floor(epoch(bar_time)) AS at_s, sum(signal) AS signals,
        arg_max(ret_fwd - fee_bps / 10000, decision_id) AS net
    FROM traded_decisions
    GROUP BY run_id, symbol, at_s
), orders AS (
    SELECT run_id, symbol, signals, delay_s, at_s + delay_s AS due_s
    FROM (SELECT *, unnest([0, 10, 30, 60, 180]) AS delay_s FROM bars)
)
SELECT o.run_id, delay_s, sum(if(at_s <= due_s + 60, o.signals, 0))::BIGINT AS trades,
    sum(if(at_s <= due_s + 60, o.signals * net, 0)) AS pnl
FROM orders o ASOF LEFT JOIN bars b ON o.run_id = b.run_id AND o.symbol = b.symbol AND due_s <= at_s
GROUP BY o.run_id, delay_s
