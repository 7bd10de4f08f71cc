WITH measured AS (
    SELECT 'cv' AS measure, cv AS x FROM profiles WHERE cv IS NOT NULL
    UNION ALL SELECT 'zero_pct', 100 * zero_days / n_days FROM profiles
),
bounds AS (
    SELECT measure, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, max(x) + pad AS high
    FROM measured GROUP BY measure
),
bins AS (
    SELECT measure, bin::INT AS bin, low + (high - low) * (bin - 1) / 30 AS bin_low,
           low + (high - low) * bin / 30 AS bin_high
    FROM (SELECT *, unnest(range(1, 31)) AS bin FROM bounds)
)
SELECT measure, bin, bin_low, bin_high,
       count(*) FILTER (x >= bin_low - 1e-9 AND (x < bin_high - 1e-9 OR bin = 30)) AS n_series
FROM bins JOIN measured USING (measure) GROUP BY ALL
