-- uses: bar_returns
SELECT symbol, bar_time::DATE AS bar_date, count(*) AS n_returns,
    sqrt(sum(ret * ret)) AS realised_vol, avg(abs(ret)) AS mean_abs_return, sum(ret) AS net_return
FROM bar_returns
GROUP BY ALL
