"""DuckDB statements of what the table-based queries return, used to test them.

Each statement reads the landed-object tables as views named trending_rows,
stat_files, category_docs and object_events, and is written independently
of the Spark plans (window functions where Spark aggregates, and so on).
"""

from __future__ import annotations

from vidlake.layout import LANDING, STAT_COLUMNS

_ROOT = LANDING.statistics_prefix
_REF = LANDING.reference_prefix

_MASKED = ",\n".join(f"    CASE WHEN list_contains(f.header, '{c}') THEN r.{c} END AS {c}" for c in STAT_COLUMNS)


def _counter_ok(c: str) -> str:
    return f"(regexp_matches({c}, '^[0-9]+$') OR regexp_matches({c}, '^[0-9]{{1,3}}(,[0-9]{{3}})+$'))"


def _counter(c: str) -> str:
    return f"CASE WHEN {_counter_ok(c)} THEN TRY_CAST(replace({c}, ',', '') AS BIGINT) END"


_DAY = ("CASE WHEN regexp_matches(trending_date, '^[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}$') THEN "
        "CAST(try_strptime('20' || substr(trending_date, 1, 2) || '-' || substr(trending_date, 7, 2) || '-' "
        "|| substr(trending_date, 4, 2), '%Y-%m-%d') AS DATE) END")

LINES_CTE = f"""
files AS (
  SELECT file_id, file_path, header, landed_at,
    CASE WHEN starts_with(file_path, '{_ROOT}')
          AND regexp_matches(substr(file_path, {len(_ROOT) + 1}), '^[^/=]*=[^/]*/')
         THEN regexp_extract(substr(file_path, {len(_ROOT) + 1}), '^[^/=]*=([^/]*)/', 1) END AS region
  FROM stat_files),
lines AS (
  SELECT r.file_id, r.line_no, f.file_path, f.landed_at, f.region,
{_MASKED}
  FROM trending_rows r JOIN files f USING (file_id)),
judged AS (
  SELECT *, {_DAY} AS tday,
    CASE
      WHEN region IS NULL THEN 'no_region'
      WHEN video_id IS NULL OR video_id = '' THEN 'no_video_id'
      WHEN ({_DAY}) IS NULL THEN 'bad_trending_date'
      WHEN NOT coalesce(regexp_matches(category_id, '^[0-9]+$'), false) THEN 'bad_category_id'
      WHEN NOT coalesce({_counter_ok('views')}, false) THEN 'bad_views'
      WHEN NOT coalesce({_counter_ok('likes')}, false) THEN 'bad_likes'
      WHEN NOT coalesce({_counter_ok('dislikes')}, false) THEN 'bad_dislikes'
      WHEN NOT coalesce(comments_disabled IN ('True', 'False') AND ratings_disabled IN ('True', 'False')
                        AND video_error_or_removed IN ('True', 'False'), false) THEN 'bad_flag'
    END AS reason
  FROM lines),
typed AS (
  SELECT file_id, line_no, video_id, region, tday AS trending_day, title, channel_title,
    TRY_CAST(category_id AS INTEGER) AS category_id,
    TRY_CAST(publish_time AS TIMESTAMP) AS published_at,
    CASE WHEN tags IS NULL THEN NULL WHEN tags = '[none]' THEN []::VARCHAR[]
         ELSE list_transform(string_split(tags, '|'), lambda t: regexp_replace(t, '(?s)^"(.*)"$', '\\1')) END AS tags,
    {_counter('views')} AS views, {_counter('likes')} AS likes, {_counter('dislikes')} AS dislikes,
    {_counter('comment_count')} AS comment_count,
    comments_disabled = 'True' AS comments_disabled, ratings_disabled = 'True' AS ratings_disabled,
    video_error_or_removed = 'True' AS video_error_or_removed,
    CASE WHEN description <> '' THEN description END AS description,
    landed_at
  FROM judged WHERE reason IS NULL),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY video_id, region, trending_day
                       ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn,
    count(DISTINCT {{'v': views, 'l': likes, 'd': dislikes, 'c': comment_count}})
      OVER (PARTITION BY video_id, region, trending_day) AS versions
  FROM typed),
vdl AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"""


def _with(body: str) -> str:
    return f"WITH {LINES_CTE}\n{body}"


_TYPED_COLS = ("file_id, line_no, video_id, region, trending_day, title, channel_title, category_id, "
               "published_at, tags, views, likes, dislikes, comment_count, comments_disabled, "
               "ratings_disabled, video_error_or_removed, description")

_CLEAN_COLS = ", ".join(STAT_COLUMNS + ["region"])
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND {c} <> ''" for c in STAT_COLUMNS + ["region"])

SQL = {
    "typed_statistics": _with(f"SELECT {_TYPED_COLS} FROM typed"),
    "quarantine_lines": _with(
        "SELECT file_id, line_no, reason, [" + ", ".join(STAT_COLUMNS) + "] AS raw_values "
        "FROM judged WHERE reason IS NOT NULL"),
    "video_day_latest": _with(
        "SELECT video_id, region, trending_day, views, likes, dislikes, comment_count, title, channel_title, "
        "category_id, file_id, versions FROM vdl"),
    "dedupe_statistics": _with(
        f"SELECT {_CLEAN_COLS}, count(*) AS copies FROM lines WHERE {_PRESENT} GROUP BY ALL"),
    "header_drift_report": f"""
        WITH std AS (SELECT {['video_id', 'trending_date', 'title', 'channel_title', 'category_id',
                              'publish_time', 'tags', 'views', 'likes', 'dislikes', 'comment_count',
                              'thumbnail_link', 'comments_disabled', 'ratings_disabled',
                              'video_error_or_removed', 'description']}::VARCHAR[] AS s)
        SELECT file_id, file_path,
          list_filter(s, lambda x: NOT list_contains(header, x)) AS missing_columns,
          list_filter(header, lambda x: NOT list_contains(s, x)) AS extra_columns,
          list_filter(header, lambda x: list_contains(s, x)) <> list_filter(s, lambda x: list_contains(header, x)) AS reordered
        FROM stat_files, std WHERE header <> s""",
    "file_load_audit": _with("""
        SELECT f.file_id, f.file_path, f.region,
          count(l.file_id) AS lines,
          count(l.file_id) FILTER (WHERE NOT l.m AND l.region IS NOT NULL) AS kept,
          count(l.file_id) FILTER (WHERE NOT l.m AND l.region IS NULL) AS no_region,
          count(l.file_id) FILTER (WHERE l.m) AS missing_value
        FROM files f LEFT JOIN (SELECT file_id, region, NOT (""" + " AND ".join(
            f"coalesce({c} <> '', false)" for c in STAT_COLUMNS) + """) AS m FROM lines) l
          ON f.file_id = l.file_id
        GROUP BY f.file_id, f.file_path, f.region"""),
    "late_line_audit": _with("""
        , per_file AS (
          SELECT f.file_id, f.file_path, f.region, f.landed_at, max(l.tday) AS max_day
          FROM files f LEFT JOIN judged l ON l.file_id = f.file_id AND l.tday IS NOT NULL
          WHERE f.region IS NOT NULL GROUP BY ALL),
        marks AS (
          SELECT a.file_id, a.file_path, a.region,
            (SELECT max(b.max_day) FROM per_file b WHERE b.region = a.region AND b.landed_at < a.landed_at) AS mark
          FROM per_file a)
        SELECT m.file_id, m.file_path, m.region, count(*) AS late_lines,
               CAST(max(m.mark - l.tday) AS INTEGER) AS max_days_late
        FROM marks m JOIN judged l ON l.file_id = m.file_id
        WHERE l.tday IS NOT NULL AND l.tday < m.mark
        GROUP BY ALL""".replace("\n        , per_file", ", per_file", 1)),
    "trending_streaks": _with("""
        , g AS (SELECT video_id, region, trending_day,
                  trending_day - CAST(row_number() OVER (PARTITION BY video_id, region ORDER BY trending_day) AS INTEGER) AS grp
                FROM vdl)
        SELECT video_id, region, min(trending_day) AS streak_start, max(trending_day) AS streak_end,
               CAST(max(trending_day) - min(trending_day) + 1 AS INTEGER) AS days
        FROM g GROUP BY video_id, region, grp"""),
    "video_trending_summary": _with("""
        SELECT video_id, CAST(count(DISTINCT region) AS INTEGER) AS regions,
               list_sort(list(DISTINCT region)) AS region_list,
               CAST(count(DISTINCT trending_day) AS INTEGER) AS trending_days,
               min(trending_day) AS first_day, max(trending_day) AS last_day,
               max(views) AS peak_views, count(*) AS region_days
        FROM vdl GROUP BY video_id"""),
    "daily_view_gain": _with("""
        SELECT video_id, region, trending_day, views,
          lag(trending_day) OVER w AS prev_day,
          CAST(trending_day - lag(trending_day) OVER w AS INTEGER) AS days_since_prev,
          views - lag(views) OVER w AS view_gain
        FROM vdl WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_day)"""),
    "top_videos_per_region_day": _with("""
        SELECT region, trending_day, CAST(rk AS INTEGER) AS rank, video_id, views, title FROM (
          SELECT *, row_number() OVER (PARTITION BY region, trending_day ORDER BY views DESC, video_id ASC) AS rk
          FROM vdl WHERE views IS NOT NULL) WHERE rk <= 10"""),
    "category_share_daily": _with("""
        SELECT region, trending_day, category_id, count(DISTINCT video_id) AS videos,
          count(DISTINCT video_id) / (SELECT count(DISTINCT v2.video_id) FROM vdl v2
                                      WHERE v2.region = vdl.region AND v2.trending_day = vdl.trending_day) AS share
        FROM vdl GROUP BY region, trending_day, category_id"""),
    "engagement_by_category": _with("""
        SELECT region, category_id, count(*) AS rows,
          sum(likes) FILTER (WHERE NOT ratings_disabled AND likes + dislikes > 0)
            / sum(likes + dislikes) FILTER (WHERE NOT ratings_disabled AND likes + dislikes > 0) AS like_ratio,
          1000.0 * sum(comment_count) FILTER (WHERE NOT comments_disabled AND comment_count IS NOT NULL AND views > 0)
            / sum(views) FILTER (WHERE NOT comments_disabled AND comment_count IS NOT NULL AND views > 0) AS comments_per_1k
        FROM vdl GROUP BY region, category_id"""),
    "time_to_trend": _with("""
        , firsts AS (SELECT video_id, region, trending_day AS first_day, published_at,
                       row_number() OVER (PARTITION BY video_id, region ORDER BY trending_day) AS rn FROM vdl)
        SELECT video_id, region, first_day, published_at, CAST(published_at AS DATE) AS publish_day,
               CAST(first_day - CAST(published_at AS DATE) AS INTEGER) AS days_to_trend
        FROM firsts WHERE rn = 1 AND published_at IS NOT NULL"""),
    "cross_region_spread": _with("""
        , fr AS (SELECT video_id, region, min(trending_day) AS fd FROM vdl GROUP BY ALL),
        o AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fd, region) AS rn,
                    count(*) OVER (PARTITION BY video_id) AS n FROM fr)
        SELECT video_id, CAST(max(n) AS INTEGER) AS regions,
          max(region) FILTER (WHERE rn = 1) AS origin_region,
          max(fd) FILTER (WHERE rn = 1) AS origin_day,
          CAST(max(fd) - max(fd) FILTER (WHERE rn = 1) AS INTEGER) AS spread_days,
          list(region ORDER BY fd, region) FILTER (WHERE rn > 1) AS later_regions
        FROM o WHERE n >= 2 GROUP BY video_id"""),
    "disabled_features_effect": _with("""
        , pairs AS (
          SELECT video_id, region, arg_max(comments_disabled, trending_day) AS comments_disabled,
                 arg_max(ratings_disabled, trending_day) AS ratings_disabled,
                 max(views) AS peak_views, count(*) AS days
          FROM vdl GROUP BY video_id, region)
        SELECT comments_disabled, ratings_disabled, count(*) AS pairs,
               quantile_cont(peak_views, 0.5) AS median_peak_views, avg(days) AS avg_days
        FROM pairs GROUP BY ALL"""),
    "publish_hour_profile": _with("""
        , firsts AS (SELECT video_id, region, trending_day AS first_day, published_at,
                       row_number() OVER (PARTITION BY video_id, region ORDER BY trending_day) AS rn FROM vdl),
        t AS (SELECT region, published_at, CAST(first_day - CAST(published_at AS DATE) AS INTEGER) AS d
              FROM firsts WHERE rn = 1 AND published_at IS NOT NULL)
        SELECT region, CAST(isodow(published_at) AS INTEGER) AS weekday, CAST(hour(published_at) AS INTEGER) AS hour,
               count(*) AS videos, quantile_cont(d, 0.5) AS median_days_to_trend
        FROM t GROUP BY ALL"""),
    "region_category_cube": _with("""
        SELECT region, category_id, CAST(date_trunc('week', trending_day) AS DATE) AS week_start,
               count(*) AS rows, count(DISTINCT video_id) AS videos
        FROM vdl GROUP BY CUBE (region, category_id, CAST(date_trunc('week', trending_day) AS DATE))"""),
    "daily_rank_movement": _with("""
        , r AS (SELECT video_id, region, trending_day, views,
                  CAST(rank() OVER (PARTITION BY region, trending_day ORDER BY views DESC) AS INTEGER) AS rank
                FROM vdl WHERE views IS NOT NULL)
        SELECT *, lag(rank) OVER w AS prev_rank, lag(rank) OVER w - rank AS rank_change
        FROM r WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_day)"""),
    "video_region_pivot": _with(
        "SELECT video_id, " + ", ".join(
            f"max(views) FILTER (WHERE region = '{r}') AS \"{r}\"" for r in
            ["ca", "de", "fr", "gb", "in", "jp", "kr", "mx", "ru", "us"])
        + " FROM vdl WHERE region IN ('ca','de','fr','gb','in','jp','kr','mx','ru','us') GROUP BY video_id"),
    "description_link_hosts": _with("""
        , texts AS (SELECT DISTINCT video_id, region, description FROM vdl WHERE description IS NOT NULL),
        h AS (SELECT video_id, region,
                rtrim(lower(unnest(regexp_extract_all(description, '(?i)https?://([A-Za-z0-9.-]*)', 1))), '.') AS host
              FROM texts)
        SELECT region, host, count(DISTINCT video_id) AS videos, count(*) AS links
        FROM h WHERE host <> '' GROUP BY region, host"""),
    "removed_videos": _with("""
        , f AS (SELECT video_id, region, min(trending_day) FILTER (WHERE video_error_or_removed) AS first_flag_day
                FROM vdl GROUP BY ALL)
        SELECT v.video_id, v.region, f.first_flag_day,
          CAST(count(*) FILTER (WHERE v.video_error_or_removed) AS INTEGER) AS flagged_days,
          CAST(count(*) FILTER (WHERE v.trending_day > f.first_flag_day) AS INTEGER) AS days_after,
          max(v.trending_day) AS last_day
        FROM vdl v JOIN f USING (video_id, region) WHERE f.first_flag_day IS NOT NULL
        GROUP BY v.video_id, v.region, f.first_flag_day"""),
    "weekly_new_videos": _with("""
        , fw AS (SELECT video_id, region, CAST(date_trunc('week', min(trending_day)) AS DATE) AS wk FROM vdl GROUP BY ALL),
        span AS (SELECT region, CAST(date_trunc('week', min(trending_day)) AS DATE) AS lo,
                        CAST(date_trunc('week', max(trending_day)) AS DATE) AS hi FROM vdl GROUP BY region),
        weeks AS (SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span),
        n AS (SELECT region, wk, count(*) AS c FROM fw GROUP BY ALL)
        SELECT w.region, w.week_start, coalesce(n.c, 0) AS new_videos,
          CAST(sum(coalesce(n.c, 0)) OVER (PARTITION BY w.region ORDER BY w.week_start) AS BIGINT) AS cumulative_videos
        FROM weeks w LEFT JOIN n ON n.region = w.region AND n.wk = w.week_start"""),
    "retention_curve": _with("""
        , p AS (SELECT video_id, region, min(trending_day) AS f, arg_min(category_id, trending_day) AS cat
                FROM vdl GROUP BY ALL),
        ks AS (SELECT unnest(range(0, 15)) AS k),
        cats AS (SELECT cat, count(*) AS pairs FROM p GROUP BY cat)
        SELECT c.cat AS category_id, CAST(ks.k AS INTEGER) AS k, c.pairs,
          (SELECT count(*) FROM p JOIN vdl v USING (video_id, region)
           WHERE p.cat = c.cat AND v.trending_day = p.f + CAST(ks.k AS INTEGER)) AS still,
          (SELECT count(*) FROM p JOIN vdl v USING (video_id, region)
           WHERE p.cat = c.cat AND v.trending_day = p.f + CAST(ks.k AS INTEGER)) / c.pairs AS share
        FROM cats c, ks"""),
    "parse_object_events": """
        WITH ok AS (
          SELECT message_id, received_at, payload FROM object_events
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
            AND json_type(payload, '$.Records') = 'ARRAY'),
        rec AS (
          SELECT message_id, received_at, unnest(range(CAST(json_array_length(payload, '$.Records') AS BIGINT))) AS pos,
                 payload FROM ok),
        r AS (SELECT message_id, received_at, pos, json_extract(payload, '$.Records[' || pos || ']') AS j FROM rec)
        SELECT message_id, received_at, CAST(pos AS INTEGER) AS pos,
          json_extract_string(j, '$.eventName') AS event_name,
          TRY_CAST(json_extract_string(j, '$.eventTime') AS TIMESTAMP) AS event_time,
          json_extract_string(j, '$.s3.bucket.name') AS bucket,
          json_extract_string(j, '$.s3.object.key') AS object_key,
          url_decode(replace(json_extract_string(j, '$.s3.object.key'), '+', ' ')) AS decoded_key,
          's3://' || json_extract_string(j, '$.s3.bucket.name') || '/' || json_extract_string(j, '$.s3.object.key') AS uri,
          TRY_CAST(json_extract(j, '$.s3.object.size') AS BIGINT) AS object_size
        FROM r""",
}

_EVENTS_KEYS = """
  ok AS (
    SELECT message_id, received_at, payload FROM object_events
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.Records') = 'ARRAY'),
  rec AS (SELECT message_id, received_at,
            url_decode(replace(json_extract_string(payload, '$.Records[' || pos || '].s3.object.key'), '+', ' ')) AS k
          FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.Records') AS BIGINT))) AS pos FROM ok)),
  told AS (SELECT k AS object_key, min(received_at) AS first_received_at FROM rec WHERE k IS NOT NULL GROUP BY k),
  landed AS (SELECT file_path AS object_key, max(landed_at) AS landed_at FROM (
               SELECT file_path, landed_at FROM stat_files UNION ALL SELECT file_path, landed_at FROM category_docs)
             GROUP BY file_path)"""

SQL["notification_reconcile"] = f"""
WITH {_EVENTS_KEYS}
SELECT coalesce(l.object_key, t.object_key) AS object_key,
       CASE WHEN t.object_key IS NULL THEN 'no_notification' ELSE 'no_object' END AS side,
       l.landed_at, t.first_received_at
FROM landed l FULL JOIN told t ON l.object_key = t.object_key
WHERE l.object_key IS NULL OR t.object_key IS NULL"""

SQL["column_profile"] = _with(f"""
, cells AS (
  SELECT region, unnest({STAT_COLUMNS}) AS column_name, unnest([{", ".join(f"nullif({c}, '')" for c in STAT_COLUMNS)}]) AS value
  FROM lines),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY region, column_name, value) AS times FROM cells),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY region, column_name ORDER BY value IS NULL, times DESC, value) AS place FROM counted)
SELECT region, column_name, count(*) AS lines, count(value) AS filled, count(DISTINCT value) AS distinct_values,
  CAST(min(length(value)) AS INTEGER) AS shortest, CAST(max(length(value)) AS INTEGER) AS longest,
  max(CASE WHEN place = 1 THEN value END) AS top_value,
  max(CASE WHEN place = 1 AND value IS NOT NULL THEN times ELSE 0 END) AS top_count
FROM ordered GROUP BY region, column_name""")

SQL["landing_latency"] = f"""
WITH {_EVENTS_KEYS},
  d AS (SELECT CAST(l.landed_at AS DATE) AS landing_day,
          (epoch_us(t.first_received_at) - epoch_us(l.landed_at)) / 1e6 AS delay_s
        FROM landed l LEFT JOIN told t USING (object_key))
SELECT landing_day, count(*) AS objects, count(delay_s) AS notified,
       quantile_cont(delay_s, 0.5) AS median_delay_s, max(delay_s) AS max_delay_s
FROM d GROUP BY landing_day"""

_DOCS = f"""
  cur AS (SELECT file_path, arg_max(body, (landed_at, doc_id)) AS body, max(landed_at) AS landed_at
          FROM category_docs WHERE starts_with(file_path, '{_REF}') AND ends_with(file_path, '.json')
          GROUP BY file_path),
  ok AS (SELECT * FROM cur WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
  items AS (SELECT file_path, landed_at, pos,
                   json_extract(body, '$.items[' || pos || ']') AS it
            FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT))) AS pos
                  FROM ok))"""

SQL["category_dimension"] = f"""
WITH {_DOCS},
  keyed AS (
    SELECT lower(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(.*)_category_id\\.json$', 1)) AS country,
           CAST(json_extract_string(it, '$.id') AS INTEGER) AS id_value,
           json_extract_string(it, '$.id') AS id_text,
           json_extract_string(it, '$.snippet.title') AS title,
           CAST(json_extract(it, '$.snippet.assignable') AS BOOLEAN) AS assignable,
           json_extract_string(it, '$.snippet.channelId') AS channelid,
           file_path AS source_key,
           row_number() OVER (PARTITION BY
             lower(regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(.*)_category_id\\.json$', 1)),
             CAST(json_extract_string(it, '$.id') AS INTEGER)
             ORDER BY landed_at DESC, file_path DESC, pos ASC) AS rn
    FROM items
    WHERE regexp_matches(file_path, '_category_id\\.json$')
      AND regexp_matches(json_extract_string(it, '$.id'), '^[0-9]+$'))
SELECT country, id_value, id_text, title, assignable, channelid, source_key FROM keyed WHERE rn = 1"""

_DIM_KEYED = SQL["category_dimension"][len("WITH "):SQL["category_dimension"].index(
    "SELECT country, id_value, id_text, title, assignable, channelid, source_key FROM keyed WHERE rn = 1")]

SQL["regional_category_join"] = _with(f"""
, {_DIM_KEYED.strip()},
  dim AS (SELECT country, id_value, title, assignable, channelid FROM keyed WHERE rn = 1),
  clean AS (SELECT {_CLEAN_COLS} FROM lines WHERE {_PRESENT})
SELECT clean.*, dim.title AS category_title, dim.assignable, dim.channelid
FROM clean LEFT JOIN dim
  ON dim.country = lower(clean.region)
 AND dim.id_value = CASE WHEN regexp_matches(clean.category_id, '^[0-9]+$') THEN TRY_CAST(clean.category_id AS INTEGER) END""")

SQL["redelivered_files"] = f"""
WITH files AS (SELECT file_id, file_path, header, landed_at FROM stat_files),
content AS (
  SELECT f.file_id, count(*) AS lines,
         list([""" + ", ".join(f"CASE WHEN list_contains(f.header, '{c}') THEN r.{c} END" for c in STAT_COLUMNS) + """]
              ORDER BY """ + ", ".join(f"CASE WHEN list_contains(f.header, '{c}') THEN r.{c} END NULLS FIRST" for c in STAT_COLUMNS) + """) AS body
  FROM trending_rows r JOIN files f USING (file_id) GROUP BY f.file_id),
ranked AS (
  SELECT c.file_id, f.file_path, c.lines,
         first_value(c.file_id) OVER (PARTITION BY c.body ORDER BY f.landed_at, c.file_id) AS original_file_id
  FROM content c JOIN files f USING (file_id))
SELECT file_id, file_path, original_file_id, lines FROM ranked WHERE file_id <> original_file_id"""

SQL["category_title_conflicts"] = SQL["category_dimension"].replace(
    "SELECT country, id_value, id_text, title, assignable, channelid, source_key FROM keyed WHERE rn = 1",
    """, dim AS (SELECT country, id_value, title FROM keyed WHERE rn = 1 AND title IS NOT NULL)
SELECT id_value, list_sort(list(DISTINCT title)) AS titles, count(DISTINCT country) AS countries,
       list_sort(list(DISTINCT country)) AS documents
FROM dim GROUP BY id_value HAVING count(DISTINCT title) >= 2""")

_CATEGORY_IDS = f"""
  cat_ids AS (
    SELECT DISTINCT json_extract_string(body, '$.items[' || pos || '].id') AS id
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(body, '$.items'), 0) AS BIGINT))) AS pos FROM ok))"""

SQL["unmatched_category_ids"] = _with(f"""
, cur AS (SELECT file_path, arg_max(body, (landed_at, doc_id)) AS body
          FROM category_docs WHERE starts_with(file_path, '{_REF}') AND ends_with(file_path, '.json')
          GROUP BY file_path),
  ok AS (SELECT * FROM cur WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
{_CATEGORY_IDS},
  clean AS (SELECT * FROM lines WHERE {_PRESENT})
SELECT region, category_id, count(*) AS lines, count(DISTINCT video_id) AS videos
FROM clean WHERE category_id NOT IN (SELECT id FROM cat_ids WHERE id IS NOT NULL)
GROUP BY region, category_id""")

SQL["category_region_affinity"] = _with("""
    , pairs AS (SELECT DISTINCT video_id, region, category_id FROM vdl),
    per AS (SELECT region, category_id, count(*) AS videos FROM pairs GROUP BY ALL),
    rt AS (SELECT region, count(*) AS region_videos FROM pairs GROUP BY region),
    ct AS (SELECT category_id, count(*) AS category_videos FROM pairs GROUP BY category_id)
    SELECT per.region, per.category_id, videos, videos / region_videos AS share_in_region,
           category_videos / (SELECT count(*) FROM pairs) AS share_overall,
           (videos / region_videos) / (category_videos / (SELECT count(*) FROM pairs)) AS lift
    FROM per JOIN rt USING (region) JOIN ct USING (category_id)""")

_SCRIPT_RE = [("latin", "\\p{Latin}"), ("cyrillic", "\\p{Cyrillic}"), ("devanagari", "\\p{Devanagari}"),
              ("hangul", "\\p{Hangul}"), ("kana", "[\\p{Hiragana}\\p{Katakana}]"), ("han", "\\p{Han}")]

SQL["title_script_mix"] = _with("""
    , latest AS (SELECT video_id, region, CAST(date_trunc('month', trending_day) AS DATE) AS month,
                        arg_max(title, trending_day) AS title
                 FROM vdl WHERE title IS NOT NULL GROUP BY ALL),
    counts AS (SELECT region, month, """ + ", ".join(
        f"len(regexp_extract_all(title, '{p}')) AS {n}" for n, p in _SCRIPT_RE) + """ FROM latest),
    lab AS (SELECT region, month, CASE """ + " ".join(
        f"WHEN {n} > 0 AND {n} >= greatest({', '.join(m for m, _ in _SCRIPT_RE)})"
        + (f" AND {n} > greatest({', '.join(m for m, _ in _SCRIPT_RE[:i])})" if i else "")
        + f" THEN '{n}'" for i, (n, _) in enumerate(_SCRIPT_RE)) + """ ELSE 'other' END AS script FROM counts)
    SELECT region, month, script, count(*) AS videos,
           count(*) / sum(count(*)) OVER (PARTITION BY region, month) AS share
    FROM lab GROUP BY region, month, script""")

SQL["popularity_factors"] = _with("""
    , firsts AS (SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY trending_day) AS rn FROM vdl),
    peaks AS (SELECT video_id, region, max(views) AS peak FROM vdl GROUP BY ALL),
    f AS (SELECT firsts.category_id, ln(1 + peaks.peak) AS target, ln(1 + likes) AS likes_1,
                 ln(1 + comment_count) AS comments_1,
                 CAST(trending_day - CAST(published_at AS DATE) AS DOUBLE) AS days_to_trend,
                 CAST(length(nfc_normalize(title)) AS DOUBLE) AS title_len, CAST(len(tags) AS DOUBLE) AS tag_count
          FROM firsts JOIN peaks USING (video_id, region) WHERE rn = 1),
    c AS (SELECT * FROM f WHERE target IS NOT NULL AND likes_1 IS NOT NULL AND comments_1 IS NOT NULL
            AND days_to_trend IS NOT NULL AND title_len IS NOT NULL AND tag_count IS NOT NULL)
    SELECT category_id, count(*) AS n,
      CASE WHEN count(*) >= 3 AND var_samp(target) > 0 AND var_samp(likes_1) > 0 THEN corr(target, likes_1) END AS corr_likes,
      CASE WHEN count(*) >= 3 AND var_samp(target) > 0 AND var_samp(comments_1) > 0 THEN corr(target, comments_1) END AS corr_comments,
      CASE WHEN count(*) >= 3 AND var_samp(target) > 0 AND var_samp(days_to_trend) > 0 THEN corr(target, days_to_trend) END AS corr_days_to_trend,
      CASE WHEN count(*) >= 3 AND var_samp(target) > 0 AND var_samp(title_len) > 0 THEN corr(target, title_len) END AS corr_title_len,
      CASE WHEN count(*) >= 3 AND var_samp(target) > 0 AND var_samp(tag_count) > 0 THEN corr(target, tag_count) END AS corr_tag_count
    FROM c GROUP BY category_id""")

SQL["trending_to_peak_days"] = _with("""
    , r AS (SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY views DESC NULLS LAST, trending_day) AS rn,
                   min(trending_day) OVER (PARTITION BY video_id, region) AS first_day
            FROM vdl)
    SELECT video_id, region, first_day, trending_day AS peak_day, views AS peak_views,
           CAST(trending_day - first_day AS INTEGER) AS days_to_peak
    FROM r WHERE rn = 1 AND views IS NOT NULL""")

# Exact answers behind approximate queries: the estimates are checked against them within stated bounds.
EXACT_FOR_APPROXIMATE = {
    "approx_distinct_videos": _with("""
        SELECT region, CAST(date_trunc('month', trending_day) AS DATE) AS month, count(*) AS lines,
               count(DISTINCT video_id) AS est_videos
        FROM typed GROUP BY ALL"""),
}

ALL = SQL
