-- uses: build_features
WITH long AS (
    SELECT date_trunc('month', bar_time)::DATE AS month_start,
        year(bar_time) = (SELECT min(year(bar_time)) FROM build_features) AS in_baseline,
        unnest(['ma1_pct', 'zscore_6', 'vol_20']) AS feature,
        round(unnest([ma1_pct, zscore_6, vol_20]), 7) AS x
    FROM build_features
), edges AS (
    SELECT feature,
        list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM long WHERE in_baseline GROUP BY feature)
), binned AS (
    SELECT *, len(list_filter(cuts, lambda cut: cut < x)) AS own_bin, unnest(range(10)) AS bin
    FROM long JOIN edges USING (feature)
), baseline AS (
    SELECT feature, bin, (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS expected
    FROM binned WHERE in_baseline GROUP BY feature, bin
), months AS (
    SELECT feature, month_start, bin, count(*) AS n,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS observed
    FROM binned GROUP BY feature, month_start, bin
)
SELECT feature, month_start, n, sum((observed - expected) * ln(observed / expected)) AS psi
FROM months JOIN baseline USING (feature, bin)
GROUP BY feature, month_start, n
