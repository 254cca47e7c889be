WITH d AS (SELECT doc_id AS id, list_position(['de', 'en', 'es', 'fr'], lang) - 1 AS t
           FROM documents WHERE lang IN ('de', 'en', 'es', 'fr')),
s AS (SELECT m AS model, id, t, k,
        1 + ((id * (7 + 2 * m) + k * (3 + 4 * m) + id * k) % 11) + CASE WHEN k = t THEN 4 + 3 * m ELSE 0 END AS score
      FROM d, range(0, 3) r(m), range(0, 4) q(k))
SELECT CAST(model AS INTEGER) AS model, id, CAST(t AS INTEGER) AS label_idx,
    sum(score) FILTER (WHERE k = 0) / sum(score) AS de, sum(score) FILTER (WHERE k = 1) / sum(score) AS en,
    sum(score) FILTER (WHERE k = 2) / sum(score) AS es, sum(score) FILTER (WHERE k = 3) / sum(score) AS fr
FROM s GROUP BY model, id, t
