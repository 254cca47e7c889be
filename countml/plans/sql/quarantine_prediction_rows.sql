WITH f AS (
    SELECT model, id, written_at, unnest(list_filter([
        CASE WHEN Class_1 IS NULL OR Class_2 IS NULL OR Class_3 IS NULL OR Class_4 IS NULL OR Class_5 IS NULL OR Class_6 IS NULL OR Class_7 IS NULL OR Class_8 IS NULL OR Class_9 IS NULL THEN 'null_score' END,
        CASE WHEN id NOT IN (SELECT id FROM submission_template) THEN 'stray_id' END,
        CASE WHEN coalesce(Class_1 < 0 OR Class_2 < 0 OR Class_3 < 0 OR Class_4 < 0 OR Class_5 < 0 OR Class_6 < 0 OR Class_7 < 0 OR Class_8 < 0 OR Class_9 < 0, false) THEN 'negative_score' END,
        CASE WHEN coalesce(Class_1 = 0 AND Class_2 = 0 AND Class_3 = 0 AND Class_4 = 0 AND Class_5 = 0 AND Class_6 = 0 AND Class_7 = 0 AND Class_8 = 0 AND Class_9 = 0, false) THEN 'zero_row' END], lambda x: x IS NOT NULL)) AS reason
    FROM predictions)
SELECT model, id, written_at, reason, count(*) AS n_rows FROM f GROUP BY ALL
