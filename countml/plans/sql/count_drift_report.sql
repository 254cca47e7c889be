WITH a AS (UNPIVOT (SELECT DISTINCT * EXCLUDE (target) FROM train_counts) ON COLUMNS('^feat_') INTO NAME feature VALUE v),
b AS (UNPIVOT (SELECT DISTINCT * FROM test_counts) ON COLUMNS('^feat_') INTO NAME feature VALUE v),
n AS (
    SELECT feature, v, count(*) FILTER (t = 1) AS x, count(*) FILTER (t = 2) AS y
    FROM (SELECT 1 AS t, feature, v FROM a UNION ALL SELECT 2, feature, v FROM b) GROUP BY ALL),
shares AS (
    SELECT *, sum(x) OVER (PARTITION BY feature ORDER BY v) / sum(x) OVER (PARTITION BY feature) AS share_x,
           sum(y) OVER (PARTITION BY feature ORDER BY v) / sum(y) OVER (PARTITION BY feature) AS share_y FROM n)
SELECT feature, sum(x)::BIGINT AS n_train, sum(y)::BIGINT AS n_test,
       ln((1 + sum(x)) / (1 + coalesce(sum(x) FILTER (v > 0), 0))) + 1 AS idf_train,
       ln((1 + sum(y)) / (1 + coalesce(sum(y) FILTER (v > 0), 0))) + 1 AS idf_test, max(abs(share_x - share_y)) AS ks
FROM shares GROUP BY feature
