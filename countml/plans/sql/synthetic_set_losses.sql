WITH d AS (SELECT doc_id AS id, list_position(['de', 'en', 'es', 'fr'], lang) - 1 AS t
           FROM documents WHERE lang IN ('de', 'en', 'es', 'fr')),
s AS (SELECT m AS model, id, t, k,
        1 + ((id * (7 + 2 * m) + k * (3 + 4 * m) + id * k) % 11) + CASE WHEN k = t THEN 4 + 3 * m ELSE 0 END AS score
      FROM d, range(0, 3) r(m), range(0, 4) q(k)),
p AS (SELECT model, id, t, k, score / sum(score) OVER (PARTITION BY model, id) AS p FROM s),
prod AS (SELECT id, t, k, exp(sum(ln(p))) AS x, avg(p) AS mean FROM p GROUP BY id, t, k),
prodn AS (SELECT id, t, k, x / sum(x) OVER (PARTITION BY id) AS p, mean FROM prod),
all_rows AS (SELECT CAST(model AS VARCHAR) AS model, id, p FROM p WHERE k = t
             UNION ALL SELECT 'product', id, p FROM prodn WHERE k = t
             UNION ALL SELECT 'mean', id, mean FROM prodn WHERE k = t)
SELECT model, count(*) AS n_rows, -avg(ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss FROM all_rows GROUP BY model
