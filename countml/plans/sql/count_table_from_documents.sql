WITH d AS (SELECT doc_id AS id, lang AS label, list_position(['de', 'en', 'es', 'fr'], lang) - 1 AS label_idx,
           regexp_extract_all(lower(coalesce(text, '')), '[a-z]+') AS toks
           FROM documents WHERE lang IN ('de', 'en', 'es', 'fr')),
t AS (SELECT id, unnest(toks) AS tok FROM d),
v AS (SELECT tok, count(*) AS n FROM t GROUP BY tok ORDER BY n DESC, tok COLLATE "C" LIMIT 93),
vp AS (SELECT tok, row_number() OVER (ORDER BY n DESC, tok COLLATE "C") AS pos FROM v),
c AS (SELECT t.id, vp.pos, count(*) AS n FROM t JOIN vp USING (tok) GROUP BY ALL),
m AS (SELECT id, map_from_entries(list(struct_pack(k := pos, v := n))) AS m FROM c GROUP BY id)
SELECT d.id, d.label, CAST(d.label_idx AS INTEGER) AS label_idx,
    list_transform(range(1, 94), lambda i: CAST(coalesce(m.m[i], 0) AS INTEGER)) AS counts
FROM d LEFT JOIN m USING (id)
