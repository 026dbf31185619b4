-- uses: training_rows
-- Each step of the recursion predicts and then learns the next row of every symbol.
WITH RECURSIVE examples AS MATERIALIZED (
    SELECT bar_time, symbol, label, ret_fwd,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS n,
        [ma1, ma1_prev, ma1_diff, ma1_pct, ma1_mean_6, ma1_std_6, ma1_mean_20, ma1_std_20,
            zscore_6, vol_20, ma_short_10, ma_long_20, ma_cross] AS x
    FROM training_rows
), models AS (
    SELECT symbol, 0::BIGINT AS n, 0::DOUBLE AS proba_up, 0::DOUBLE AS b,
        list_resize([]::DOUBLE[], 13, 0) AS w, w AS mean, w AS m2
    FROM examples WHERE n = 1
    UNION ALL
    SELECT symbol, n, proba_up, b - 0.01 * g,
        list_transform(w, lambda v, i: v - 0.01 * g * z[i]), mean, m2
    FROM (
        SELECT *, 1 / (1 + exp(-list_dot_product(w, z) - b)) - label AS g
        FROM (
            SELECT *, list_transform(x, lambda v, i:
                if(sqrt(m2[i] / n) > 1e-9 * abs(mean[i]), (v - mean[i]) / sqrt(m2[i] / n), 0)) AS z
            FROM (
                SELECT e.symbol, e.n, label, x, w, b,
                    1 / (1 + exp(-b - list_dot_product(w, list_transform(x, lambda v, i:
                        if(m.n > 0 AND sqrt(m.m2[i] / m.n) > 1e-9 * abs(m.mean[i]),
                            (v - m.mean[i]) / sqrt(m.m2[i] / m.n), 0))))) AS proba_up,
                    list_transform(x, lambda v, i: m.mean[i] + (v - m.mean[i]) / e.n) AS mean,
                    list_transform(x, lambda v, i: m.m2[i] + pow(v - m.mean[i], 2) * m.n / e.n)
                        AS m2
                FROM models AS m JOIN examples AS e ON e.symbol = m.symbol AND e.n = m.n + 1
            )
        )
    )
)
SELECT bar_time, symbol, proba_up, (proba_up >= 0.60)::INT AS signal, label AS y_true, ret_fwd,
    if(signal = 1, ret_fwd - 0.0001, 0) AS trade_pnl
FROM examples JOIN models USING (symbol, n)
