"""Reference SQL for the exposure reports, written for DuckDB over the raw
tables registered as views under their own names.

The tests run each statement and compare it with the Spark job. Statements
with ``{min_query}`` / ``{k}`` placeholders are formatted with the job's
parameters (``REPORT_SQL_DEFAULTS`` holds the defaults).
"""

REPORT_SQL_DEFAULTS = {"min_query": 1000, "k": 500, "min_total": 1000}

# Valid impressions as a view-like subquery.
VALID_EXPOSURES_BODY = """
    SELECT dt, pvid, request_time, key_word, sku, "index"
    FROM search_log
    WHERE dim_type = 'app' AND source = 0
      AND cheat_tag['L1'] = 0 AND cheat_tag['L2_pv_logid'] = 0
      AND key_word <> '' AND true_expo = 1 AND sort_type <> 'sort_dredisprice'
"""

EXPOSURE_STATS_BODY = f"""
    SELECT dt, query, sku, expo_cnt, sku_avg_index,
           SUM(expo_cnt) OVER (PARTITION BY dt, query) AS query_expo
    FROM (
        SELECT dt, lower(key_word) AS query, sku, COUNT(*) AS expo_cnt, AVG("index") AS sku_avg_index
        FROM ({VALID_EXPOSURES_BODY}) v
        GROUP BY dt, lower(key_word), sku
    ) g
"""

KEYWORD_SKU_RANK_BODY = f"""
    SELECT * FROM (
        SELECT dt, query, sku, expo_cnt, sku_avg_index,
               CAST(RANK() OVER (PARTITION BY dt, query
                                 ORDER BY expo_cnt DESC, sku_avg_index ASC NULLS FIRST) AS INTEGER) AS query_sku_rank
        FROM ({EXPOSURE_STATS_BODY}) s
        WHERE expo_cnt > 1 AND query_expo > {{min_query}}
    ) r
    WHERE query_sku_rank <= {{k}}
"""

VALID_EXPOSURES_SQL = f"""
SELECT * FROM ({VALID_EXPOSURES_BODY}) v
WHERE dt = (SELECT MAX(dt) FROM search_log)
"""

EXPOSURE_STATS_SQL = f"SELECT * FROM ({EXPOSURE_STATS_BODY}) s"

KEYWORD_DAILY_VOLUME_SQL = f"""
SELECT dt, lower(key_word) AS query, COUNT(*) AS query_expo,
       COUNT(DISTINCT sku) AS sku_cnt, COUNT(DISTINCT pvid) AS pv_cnt,
       COUNT(*) > {{min_query}} AS eligible
FROM ({VALID_EXPOSURES_BODY}) v
GROUP BY dt, lower(key_word)
"""

KEYWORD_SKU_RANK_SQL = f"SELECT * FROM ({KEYWORD_SKU_RANK_BODY}) r"

KEYWORD_VARIANTS_SQL = f"""
SELECT dt, key_word, query, rows FROM (
    SELECT dt, key_word, lower(key_word) AS query, COUNT(*) AS rows,
           COUNT(*) OVER (PARTITION BY dt, lower(key_word)) AS spellings
    FROM ({VALID_EXPOSURES_BODY}) v
    GROUP BY dt, key_word
) s
WHERE spellings >= 2
"""

SKU_ATTRIBUTE_SNAPSHOT_SQL = """
SELECT DISTINCT dt, item_sku_id, shop_id, major_supp_brevity_code, item_name, brand_code,
       brand_name_full, item_first_cate_name, item_second_cate_name, item_third_cate_name
FROM sku_dim WHERE sku_valid_flag = 1
"""

SKU_PICTURE_SNAPSHOT_SQL = """
SELECT dt, item_sku_id, square_pic_path FROM sku_image WHERE sku_valid_flag = 1
"""

SKU_DIM_CONFLICTS_SQL = f"""
SELECT a.dt, a.item_sku_id, a.variants, r.raw_rows
FROM (SELECT dt, item_sku_id, COUNT(*) AS variants
      FROM ({SKU_ATTRIBUTE_SNAPSHOT_SQL}) s GROUP BY dt, item_sku_id HAVING COUNT(*) > 1) a
JOIN (SELECT dt, item_sku_id, COUNT(*) AS raw_rows
      FROM sku_dim WHERE sku_valid_flag = 1 GROUP BY dt, item_sku_id) r
  ON a.dt = r.dt AND a.item_sku_id = r.item_sku_id
"""

BRAND_EXPOSURE_SHARE_SQL = f"""
WITH s AS ({EXPOSURE_STATS_BODY}),
b AS (SELECT dt, item_sku_id, MIN(brand_code) AS brand_code
      FROM sku_dim WHERE sku_valid_flag = 1 GROUP BY dt, item_sku_id)
SELECT s.dt, s.query, b.brand_code, SUM(s.expo_cnt) AS brand_expo,
       SUM(s.expo_cnt) / MAX(s.query_expo) AS brand_share, COUNT(*) AS sku_cnt
FROM s LEFT JOIN b ON s.dt = b.dt AND s.sku = b.item_sku_id
GROUP BY s.dt, s.query, b.brand_code
"""

CATEGORY_EXPOSURE_SHARE_SQL = f"""
WITH v AS ({VALID_EXPOSURES_BODY}),
c AS (SELECT dt, item_sku_id, MIN(item_first_cate_name) AS item_first_cate_name
      FROM sku_dim WHERE sku_valid_flag = 1 GROUP BY dt, item_sku_id),
t AS (SELECT dt, COUNT(*) AS day_cnt FROM v GROUP BY dt)
SELECT v.dt, c.item_first_cate_name, COUNT(*) AS expo_cnt,
       COUNT(*) / MAX(t.day_cnt) AS share, COUNT(DISTINCT v.sku) AS sku_cnt
FROM v LEFT JOIN c ON v.dt = c.dt AND v.sku = c.item_sku_id
JOIN t ON v.dt = t.dt
GROUP BY v.dt, c.item_first_cate_name
"""

SKU_EXPOSURE_DAILY_SQL = f"""
WITH s AS ({EXPOSURE_STATS_BODY}), r AS ({KEYWORD_SKU_RANK_BODY}),
seen AS (SELECT dt, sku, SUM(expo_cnt) AS expo_cnt, COUNT(*) AS query_cnt FROM s GROUP BY dt, sku),
ranked AS (SELECT dt, sku, COUNT(*) AS ranked_query_cnt, MIN(query_sku_rank) AS best_rank
           FROM r GROUP BY dt, sku)
SELECT seen.dt, seen.sku, seen.expo_cnt, seen.query_cnt,
       COALESCE(ranked.ranked_query_cnt, 0) AS ranked_query_cnt, ranked.best_rank
FROM seen LEFT JOIN ranked ON seen.dt = ranked.dt AND seen.sku IS NOT DISTINCT FROM ranked.sku
"""

RANK_CHANGE_BETWEEN_DAYS_SQL = f"""
WITH r AS ({KEYWORD_SKU_RANK_BODY})
SELECT cur.dt, cur.query, cur.sku, cur.query_sku_rank, prev.query_sku_rank AS before_rank,
       prev.query_sku_rank - cur.query_sku_rank AS rank_change
FROM r cur LEFT JOIN r prev
  ON prev.query = cur.query AND prev.sku IS NOT DISTINCT FROM cur.sku
 AND CAST(prev.dt AS DATE) = CAST(cur.dt AS DATE) - INTERVAL 1 DAY
"""

RANKING_DROPOUTS_SQL = f"""
WITH r AS ({KEYWORD_SKU_RANK_BODY}), g AS ({EXPOSURE_STATS_SQL}),
days AS (SELECT DISTINCT dt, TRY_CAST(dt AS DATE) AS d FROM search_log),
pairs AS (SELECT n.dt, p.dt AS prev FROM days n JOIN days p ON p.d = n.d - INTERVAL 1 DAY),
gone AS (
    SELECT pairs.dt, r.query, r.sku, r.query_sku_rank AS before_rank,
           COALESCE((SELECT SUM(expo_cnt) FROM g WHERE g.dt = pairs.dt AND g.query = r.query
                     AND g.sku IS NOT DISTINCT FROM r.sku), 0) AS expo_cnt,
           COALESCE((SELECT SUM(expo_cnt) FROM g WHERE g.dt = pairs.dt AND g.query = r.query), 0) AS query_expo
    FROM r JOIN pairs ON r.dt = pairs.prev
    WHERE NOT EXISTS (SELECT 1 FROM r t WHERE t.dt = pairs.dt AND t.query = r.query AND t.sku IS NOT DISTINCT FROM r.sku)
)
SELECT *, CASE WHEN query_expo <= {{min_query}} THEN 'keyword_below_floor' WHEN expo_cnt = 0 THEN 'not_shown'
               WHEN expo_cnt = 1 THEN 'shown_once' ELSE 'outranked' END AS reason
FROM gone
"""

RANKING_HISTORY_SUMMARY_SQL = f"""
WITH r AS ({KEYWORD_SKU_RANK_BODY})
SELECT query, sku, COUNT(*) AS days_ranked, MIN(query_sku_rank) AS best_rank,
       MAX(query_sku_rank) AS worst_rank, MIN(dt) AS first_dt, MAX(dt) AS last_dt,
       arg_max(query_sku_rank, dt) AS last_rank
FROM r GROUP BY query, sku
"""

FIRST_EXPOSURE_PER_VIEW_BODY = f"""
    SELECT pvid, sku, dt, request_time, key_word, "index" FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY pvid, sku
                                     ORDER BY request_time ASC NULLS LAST, "index" ASC NULLS LAST, dt, key_word) AS rn
        FROM ({VALID_EXPOSURES_BODY}) v
    ) f WHERE rn = 1
"""

FIRST_EXPOSURE_PER_VIEW_SQL = f"SELECT * FROM ({FIRST_EXPOSURE_PER_VIEW_BODY}) f"

EXPOSURE_SHARE_FIRST_VIEW_SQL = f"""
WITH g AS (
    SELECT dt, lower(key_word) AS query, sku, COUNT(*) AS expo_cnt, AVG("index") AS sku_avg_index
    FROM ({FIRST_EXPOSURE_PER_VIEW_BODY}) f GROUP BY dt, lower(key_word), sku
), s AS (SELECT *, SUM(expo_cnt) OVER (PARTITION BY dt, query) AS query_expo FROM g)
SELECT dt, query, sku, expo_cnt, sku_avg_index, expo_cnt / query_expo AS query_expo_ratio,
       CAST(RANK() OVER (PARTITION BY dt, query ORDER BY expo_cnt DESC, sku_avg_index ASC NULLS FIRST) AS INTEGER)
           AS query_rank
FROM s WHERE expo_cnt > 1
"""

SEARCH_LOG_QUALITY_SQL = f"""
WITH flags AS (
    SELECT dt,
           request_time IS NOT NULL AND CAST(request_time AS DATE) <> CAST(dt AS DATE) AS late,
           key_word IS NULL OR sku IS NULL AS null_key,
           cheat_tag IS NULL OR NOT map_contains(cheat_tag, 'L1')
               OR NOT map_contains(cheat_tag, 'L2_pv_logid') AS bad_flag
    FROM search_log
), d AS (SELECT dt, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM search_log) x GROUP BY dt),
v AS (SELECT dt, COUNT(*) AS valid_rows FROM ({VALID_EXPOSURES_BODY}) v GROUP BY dt)
SELECT f.dt, COUNT(*) AS rows, COALESCE(MAX(v.valid_rows), 0) AS valid_rows,
       COUNT(*) - MAX(d.distinct_rows) AS repeated_rows,
       COUNT(*) FILTER (WHERE late) AS late_rows,
       COUNT(*) FILTER (WHERE null_key) AS null_key_rows,
       COUNT(*) FILTER (WHERE bad_flag) AS bad_flag_rows
FROM flags f JOIN d ON f.dt = d.dt LEFT JOIN v ON f.dt = v.dt
GROUP BY f.dt
"""

KEYWORD_VOLUME_SERIES_SQL = f"""
WITH v AS ({VALID_EXPOSURES_BODY}),
per_day AS (SELECT lower(key_word) AS query, dt, COUNT(*) AS cnt FROM v GROUP BY 1, 2),
busy AS (SELECT query FROM per_day GROUP BY query HAVING SUM(cnt) > {{min_total}}),
days AS (SELECT DISTINCT dt FROM search_log WHERE dt IS NOT NULL)
SELECT 'kw:' || busy.query AS series_id, CAST(CAST(days.dt AS DATE) AS TIMESTAMP) AS ds,
       COALESCE(CAST(per_day.cnt AS DOUBLE), 0.0) AS y
FROM busy CROSS JOIN days
LEFT JOIN per_day ON per_day.query = busy.query AND per_day.dt = days.dt
"""

EXPOSURE_SHARE_REPORT_DAILY_SQL = f"""
WITH s AS (SELECT * FROM ({EXPOSURE_STATS_BODY}) x WHERE dt = (SELECT MAX(dt) FROM search_log))
SELECT query, sku, expo_cnt, sku_avg_index, expo_cnt / query_expo AS query_expo_ratio,
       CAST(RANK() OVER (PARTITION BY query ORDER BY expo_cnt DESC, sku_avg_index ASC NULLS FIRST) AS INTEGER)
           AS query_rank,
       dt
FROM s WHERE expo_cnt > 1
"""

EXPOSURE_RANKING_DAILY_SQL = f"""
WITH r AS ({KEYWORD_SKU_RANK_BODY}),
d AS (SELECT MAX(dt) AS dt FROM search_log),
cur AS (SELECT r.* FROM r JOIN d ON r.dt = d.dt),
prev AS (SELECT query, sku, MIN(query_sku_rank) AS before_rank FROM r JOIN d
         ON CAST(r.dt AS DATE) = CAST(d.dt AS DATE) - INTERVAL 1 DAY GROUP BY query, sku),
attrs AS (SELECT DISTINCT item_sku_id, shop_id, major_supp_brevity_code, item_name, brand_code,
                 brand_name_full, item_first_cate_name, item_second_cate_name, item_third_cate_name
          FROM sku_dim WHERE sku_valid_flag = 1 AND dt = (SELECT dt FROM d)),
pics AS (SELECT item_sku_id, square_pic_path FROM sku_image
         WHERE sku_valid_flag = 1 AND dt = (SELECT dt FROM d))
SELECT cur.query, cur.sku, attrs.shop_id, attrs.major_supp_brevity_code, attrs.item_name,
       pics.square_pic_path, attrs.brand_code, attrs.brand_name_full, attrs.item_first_cate_name,
       attrs.item_second_cate_name, attrs.item_third_cate_name, cur.query_sku_rank,
       CAST(prev.before_rank - cur.query_sku_rank AS INTEGER) AS rank_change,
       CAST(prev.before_rank AS INTEGER) AS before_rank, cur.dt
FROM cur
LEFT JOIN attrs ON cur.sku = attrs.item_sku_id
LEFT JOIN prev ON cur.query = prev.query AND cur.sku IS NOT DISTINCT FROM prev.sku
LEFT JOIN pics ON cur.sku = pics.item_sku_id
"""

EXPOSURE_RANKING_BACKFILL_SQL = f"""
WITH r AS ({KEYWORD_SKU_RANK_BODY}),
prev AS (SELECT dt, query, sku, MIN(query_sku_rank) AS before_rank FROM r GROUP BY dt, query, sku),
attrs AS (SELECT DISTINCT dt, item_sku_id, shop_id, major_supp_brevity_code, item_name, brand_code,
                 brand_name_full, item_first_cate_name, item_second_cate_name, item_third_cate_name
          FROM sku_dim WHERE sku_valid_flag = 1),
pics AS (SELECT dt, item_sku_id, square_pic_path FROM sku_image WHERE sku_valid_flag = 1)
SELECT r.query, r.sku, attrs.shop_id, attrs.major_supp_brevity_code, attrs.item_name,
       pics.square_pic_path, attrs.brand_code, attrs.brand_name_full, attrs.item_first_cate_name,
       attrs.item_second_cate_name, attrs.item_third_cate_name, r.query_sku_rank,
       CAST(prev.before_rank - r.query_sku_rank AS INTEGER) AS rank_change,
       CAST(prev.before_rank AS INTEGER) AS before_rank, r.dt
FROM r
LEFT JOIN attrs ON r.dt = attrs.dt AND r.sku = attrs.item_sku_id
LEFT JOIN prev ON r.query = prev.query AND r.sku IS NOT DISTINCT FROM prev.sku
 AND CAST(prev.dt AS DATE) = CAST(r.dt AS DATE) - INTERVAL 1 DAY
LEFT JOIN pics ON r.dt = pics.dt AND r.sku = pics.item_sku_id
"""

SHARE_REPORT_ALL_DAYS_SQL = f"""
WITH s AS ({EXPOSURE_STATS_BODY})
SELECT dt, query, sku, expo_cnt, sku_avg_index, expo_cnt / query_expo AS query_expo_ratio,
       CAST(RANK() OVER (PARTITION BY dt, query ORDER BY expo_cnt DESC, sku_avg_index ASC NULLS FIRST) AS INTEGER)
           AS query_rank
FROM s WHERE expo_cnt > 1
"""
