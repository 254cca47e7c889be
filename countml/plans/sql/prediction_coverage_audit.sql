WITH t AS (SELECT DISTINCT id FROM submission_template),
per AS (SELECT model, id, count(*) AS rows,
        count(DISTINCT (written_at, Class_1, Class_2, Class_3, Class_4, Class_5, Class_6, Class_7, Class_8, Class_9)) AS d,
        count(*) FILTER (WHERE Class_1 IS NULL OR Class_2 IS NULL OR Class_3 IS NULL OR Class_4 IS NULL OR Class_5 IS NULL OR Class_6 IS NULL OR Class_7 IS NULL OR Class_8 IS NULL OR Class_9 IS NULL) AS nulls,
        count(*) FILTER (WHERE NOT (Class_1 IS NULL OR Class_2 IS NULL OR Class_3 IS NULL OR Class_4 IS NULL OR Class_5 IS NULL OR Class_6 IS NULL OR Class_7 IS NULL OR Class_8 IS NULL OR Class_9 IS NULL) AND (Class_1 < 0 OR Class_1 > 1 OR Class_2 < 0 OR Class_2 > 1 OR Class_3 < 0 OR Class_3 > 1 OR Class_4 < 0 OR Class_4 > 1 OR Class_5 < 0 OR Class_5 > 1 OR Class_6 < 0 OR Class_6 > 1 OR Class_7 < 0 OR Class_7 > 1 OR Class_8 < 0 OR Class_8 > 1 OR Class_9 < 0 OR Class_9 > 1 OR abs(Class_1 + Class_2 + Class_3 + Class_4 + Class_5 + Class_6 + Class_7 + Class_8 + Class_9 - 1) > 1e-6)) AS improper,
        bool_or(NOT (Class_1 IS NULL OR Class_2 IS NULL OR Class_3 IS NULL OR Class_4 IS NULL OR Class_5 IS NULL OR Class_6 IS NULL OR Class_7 IS NULL OR Class_8 IS NULL OR Class_9 IS NULL)) AS usable,
        min(written_at) AS first, max(written_at) AS last
        FROM predictions GROUP BY model, id)
SELECT model, sum(rows) AS n_rows, count(*) AS n_ids,
    count(*) FILTER (WHERE usable AND id IN (SELECT id FROM t)) AS n_covered,
    (SELECT count(*) FROM t) - count(*) FILTER (WHERE usable AND id IN (SELECT id FROM t)) AS n_missing,
    count(*) FILTER (WHERE id NOT IN (SELECT id FROM t)) AS n_stray,
    sum(rows - d) AS n_repeated, count(*) FILTER (WHERE d >= 2) AS n_rerun,
    sum(nulls) AS n_null, sum(improper) AS n_improper,
    min(first) AS first_written, max(last) AS last_written
FROM per GROUP BY model
