-- uses: bar_returns
SELECT a.symbol, lag_steps::INT AS lag_steps, count(*) AS n_pairs,
    CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END
        AS autocorr,
    avg((sign(a.ret) * sign(b.ret) > 0)::INT) AS same_sign_share
FROM (SELECT *, unnest(range(1, 13)) AS lag_steps FROM bar_returns) AS a
JOIN bar_returns AS b
    ON a.symbol = b.symbol AND b.bar_time = a.bar_time - to_seconds(10 * lag_steps)
GROUP BY a.symbol, lag_steps
HAVING n_pairs >= 30
