-- uses: traded_decisions
WITH RECURSIVE signals AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, symbol ORDER BY bar_time, decision_id) AS place
    FROM traded_decisions
    QUALIFY signal = 1
), taken AS (
    SELECT run_id, symbol, min(place) AS place, 1::BIGINT AS trade_no
    FROM signals GROUP BY run_id, symbol
    UNION ALL
    SELECT run_id, symbol, min(signals.place), trade_no + 1
    FROM taken JOIN signals USING (run_id, symbol)
    WHERE signals.place >= taken.place + greatest(horizon, 1)
    GROUP BY run_id, symbol, trade_no
)
SELECT decision_id, run_id, symbol, bar_time, trade_no, trade_pnl
FROM taken JOIN signals USING (run_id, symbol, place)
