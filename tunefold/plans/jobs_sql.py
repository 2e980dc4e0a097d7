"""Expected-result SQL (DuckDB) for the jobs that write and read back tables: snapshots,
state merges, landing, streaming jobs and reports.  Each states the table the job leaves
behind (or returns) once all input has been processed."""

from __future__ import annotations

from tunefold.plans.catalog_sql import (ALBUM_COLUMNS, NORMALIZED_ALBUMS, NORMALIZED_AUDIO_FEATURES_SQL, TOP_ALBUMS_SQL,
                                        TOP_MARKETS_SQL)
from tunefold.plans.landed_sql import ALBUM_ENTRIES_CTE, FEATURE_NAMES, FEATURE_OBJECTS_CTE, newest, utc_day
from tunefold.plans.quality_sql import LANDED_DOCUMENTS, QUARANTINE_MALFORMED_DOCUMENTS_SQL

_W = f"WITH {ALBUM_ENTRIES_CTE}"
_DAY_ALBUMS = f"dated AS (SELECT *, {utc_day('run_ts')} AS snapshot_date FROM album_rows)"
_DAILY = newest("dated", "id", ALBUM_COLUMNS, "media_id", ("snapshot_date",))

ALBUM_DAILY_SNAPSHOTS_SQL = f"{_W}, {_DAY_ALBUMS} {_DAILY}"
TOP_MARKETS_ALL_SNAPSHOTS_SQL = (
    f"{_W}, b AS (SELECT album_id AS media_id, count(DISTINCT {utc_day('run_ts')}) AS b FROM album_entries GROUP BY 1), "
    f"a AS (SELECT album_id AS media_id, market, count(DISTINCT {utc_day('run_ts')}) AS a FROM album_market_values "
    "WHERE market IS NOT NULL GROUP BY 1, 2) "
    "SELECT market, sum(a * b)::BIGINT AS release_count FROM a JOIN b USING (media_id) GROUP BY market "
    "ORDER BY release_count DESC, market ASC LIMIT 10")
POPULARITY_MOVERS_SQL = (
    f"{_W}, {_DAY_ALBUMS}, daily AS ({_DAILY}), p AS (SELECT * FROM daily WHERE popularity IS NOT NULL), "
    "s AS (SELECT media_id, arg_min(popularity, snapshot_date) AS first_popularity, "
    "arg_max(popularity, snapshot_date) AS last_popularity, count(DISTINCT snapshot_date) AS days FROM p GROUP BY media_id) "
    "SELECT media_id, first_popularity, last_popularity, last_popularity - first_popularity AS change FROM s "
    "WHERE days >= 2 ORDER BY change DESC, media_id ASC LIMIT 20")
MERGE_ALBUM_STATE_SQL = (
    f"{_W}, n AS ({NORMALIZED_ALBUMS}), seen AS (SELECT album_id AS media_id, min({utc_day('run_ts')}) AS first_seen, "
    f"max({utc_day('run_ts')}) AS last_seen FROM album_entries GROUP BY 1) "
    "SELECT n.*, seen.first_seen, seen.last_seen FROM n JOIN seen USING (media_id)")
MERGE_AUDIO_FEATURE_STATE_SQL = (
    f"WITH {FEATURE_OBJECTS_CTE}, keyed AS (SELECT * FROM feature_objects WHERE id <> ''), "
    f"n AS ({newest('keyed', 'id', FEATURE_NAMES, 'media_id')}), "
    f"seen AS (SELECT id AS media_id, max({utc_day('run_ts')}) AS last_seen FROM keyed GROUP BY 1) "
    "SELECT n.*, seen.last_seen FROM n JOIN seen USING (media_id)")
LAND_RAW_DOCUMENTS_SQL = (
    f"WITH {LANDED_DOCUMENTS} SELECT DISTINCT object_key, entity, {utc_day('run_ts')} AS run_date, "
    "strftime(timezone('UTC', run_ts), '%H%M') AS run_minute, length(payload)::BIGINT AS payload_chars FROM docs")
STREAM_FETCH_ERROR_COUNTS_SQL = (
    "SELECT entity, timezone('UTC', date_trunc('hour', timezone('UTC', requested_at))) AS window_start, count(*) AS requests, "
    "count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures, "
    "count(*) FILTER (WHERE status IS NULL OR status <> 200) / count(*) AS failure_share FROM fetch_log GROUP BY ALL")

_OUTPUT_ROWS = {
    "albums": "SELECT DISTINCT snapshot_date, album_id FROM e",
    "album_genres": "SELECT DISTINCT snapshot_date, album_id, genre FROM e, unnest(json_extract_string(album, '$.genres[*]')) x(genre) WHERE genre IS NOT NULL",
    "album_images": "SELECT DISTINCT snapshot_date, album_id FROM e, unnest(json_extract(album, '$.images[*]')) x(i) WHERE json_type(i) = 'OBJECT'",
    "album_markets": "SELECT DISTINCT snapshot_date, album_id, market FROM e, unnest(json_extract_string(album, '$.available_markets[*]')) x(market) WHERE market IS NOT NULL",
    "album_artists": "SELECT DISTINCT snapshot_date, album_id, a->>'$.id' FROM e, unnest(json_extract(album, '$.artists[*]')) x(a) WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> ''",
    "album_tracks": "SELECT DISTINCT snapshot_date, album_id, track_id FROM t",
    "track_markets": "SELECT DISTINCT snapshot_date, track_id, market FROM t, unnest(json_extract_string(track, '$.available_markets[*]')) x(market) WHERE market IS NOT NULL",
    "track_artists": "SELECT DISTINCT snapshot_date, track_id, a->>'$.id' FROM t, unnest(json_extract(track, '$.artists[*]')) x(a) WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> ''",
    "tracks": "SELECT DISTINCT snapshot_date, track_id FROM t",
    "artists": "SELECT DISTINCT snapshot_date, a->>'$.id' FROM t, unnest(json_extract(track, '$.artists[*]')) x(a) WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> ''",
    "audio_features": "SELECT DISTINCT snapshot_date, id FROM f WHERE id <> ''",
}
_PER_DAY = (f"{_W}, {FEATURE_OBJECTS_CTE}, "
            f"e AS (SELECT *, {utc_day('run_ts')} AS snapshot_date FROM album_entries), "
            f"t AS (SELECT *, {utc_day('run_ts')} AS snapshot_date FROM track_entries), "
            f"f AS (SELECT *, {utc_day('run_ts')} AS snapshot_date FROM feature_objects), "
            "counts AS (" + " UNION ALL ".join(
                f"SELECT snapshot_date, '{name}' AS output, count(*) AS row_count FROM ({sql}) GROUP BY 1"
                for name, sql in _OUTPUT_ROWS.items()) + "), "
            "names AS (SELECT unnest([" + ", ".join(f"'{n}'" for n in _OUTPUT_ROWS) + "]) AS output), "
            f"days AS (SELECT DISTINCT {utc_day('run_ts')} AS snapshot_date FROM album_docs "
            f"UNION SELECT DISTINCT {utc_day('run_ts')} FROM feature_docs)")
STRUCTURE_INCREMENTAL_SQL = (f"{_PER_DAY} SELECT d.snapshot_date, n.output, coalesce(c.row_count, 0) AS row_count "
                             "FROM days d, names n LEFT JOIN counts c ON c.snapshot_date = d.snapshot_date AND c.output = n.output")
STRUCTURE_DAY_SQL = (f"{_PER_DAY}, day AS (SELECT max({utc_day('run_ts')}) AS d FROM landed_albums) "
                     "SELECT n.output, coalesce(c.row_count, 0) AS row_count FROM names n "
                     "LEFT JOIN counts c ON c.output = n.output AND c.snapshot_date = (SELECT d FROM day)")

_FEATURE_UPSERT = NORMALIZED_AUDIO_FEATURES_SQL

SCAN_ALBUM_DAY_SQL = (
    f"WITH day AS (SELECT max({utc_day('run_ts')}) AS d FROM landed_albums), "
    "docs AS (SELECT DISTINCT object_key, run_ts, payload FROM landed_albums "
    f"WHERE {utc_day('run_ts')} = (SELECT d FROM day) AND json_valid(payload) AND json_type(payload, '$.albums') = 'ARRAY') "
    "SELECT object_key, run_ts, json_array_length(payload, '$.albums')::INTEGER AS album_slots, "
    "(SELECT count(*) FROM unnest(json_extract(payload, '$.albums[*]')) t(a) WHERE json_type(a) = 'NULL')::INTEGER AS null_albums "
    "FROM docs")

EXPAND_CATALOG_SQL = (
    "WITH disc AS (SELECT DISTINCT object_key, entity, request_key, payload FROM landed_discovery WHERE json_valid(payload)), "
    "hop0 AS (SELECT * FROM disc WHERE entity = 'categories'), "
    "cats AS (SELECT c->>'$.id' AS k FROM (SELECT unnest(json_extract(payload, '$.categories.items[*]')) AS c FROM hop0 "
    "  WHERE json_type(payload, '$.categories.items') = 'ARRAY') WHERE json_type(c) = 'OBJECT' AND c->>'$.id' <> ''), "
    "hop1 AS (SELECT * FROM disc WHERE entity = 'catnewreleases' AND request_key IN (SELECT k FROM cats)), "
    "pls AS (SELECT (p->>'$.owner.id') || '~' || (p->>'$.id') AS k FROM (SELECT unnest(json_extract(payload, '$.playlists.items[*]')) AS p "
    "  FROM hop1 WHERE json_type(payload, '$.playlists.items') = 'ARRAY') "
    "  WHERE json_type(p) = 'OBJECT' AND p->>'$.owner.id' <> '' AND p->>'$.id' <> ''), "
    "hop2 AS (SELECT * FROM disc WHERE entity = 'playlisttracks' AND request_key IN (SELECT k FROM pls)), "
    "alb AS (SELECT i->>'$.track.album.id' AS k FROM (SELECT unnest(json_extract(payload, '$.items[*]')) AS i FROM hop2 "
    "  WHERE json_type(payload, '$.items') = 'ARRAY') WHERE json_type(i) = 'OBJECT' AND i->>'$.track.album.id' <> ''), "
    f"{ALBUM_ENTRIES_CTE}, "
    "hop3 AS (SELECT DISTINCT object_key FROM album_entries WHERE album_id IN (SELECT k FROM alb)), "
    "firsts AS (SELECT json_extract(album, '$.tracks.items[0]') AS t FROM album_entries "
    "  WHERE object_key IN (SELECT object_key FROM hop3) AND json_type(album, '$.tracks.items[0]') = 'OBJECT'), "
    "first_ids AS (SELECT t->>'$.id' AS k FROM firsts WHERE t->>'$.id' <> ''), "
    "first_artists AS (SELECT a->>'$.id' AS k FROM (SELECT unnest(json_extract(t, '$.artists[*]')) AS a FROM firsts "
    "  WHERE t->>'$.id' <> '' AND json_type(t, '$.artists') = 'ARRAY') WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> ''), "
    "artist_docs AS (SELECT DISTINCT object_key, payload FROM landed_artists "
    "  WHERE json_valid(payload) AND json_type(payload, '$.artists') = 'ARRAY'), "
    "hop4a AS (SELECT DISTINCT object_key FROM (SELECT object_key, unnest(json_extract(payload, '$.artists[*]')) AS a FROM artist_docs) "
    "  WHERE json_type(a) = 'OBJECT' AND a->>'$.id' IN (SELECT k FROM first_artists)), "
    "hop4f AS (SELECT DISTINCT object_key FROM landed_features WHERE json_valid(payload) AND track_id IN (SELECT k FROM first_ids)) "
    "SELECT DISTINCT object_key, entity FROM hop0 UNION SELECT DISTINCT object_key, entity FROM hop1 "
    "UNION SELECT DISTINCT object_key, entity FROM hop2 UNION SELECT object_key, 'albums' FROM hop3 "
    "UNION SELECT object_key, 'artists' FROM hop4a UNION SELECT object_key, 'audiofeatures' FROM hop4f")

REPORT_WEEKLY_CHART_SQL = f"""
WITH {ALBUM_ENTRIES_CTE},
fetched AS (SELECT date_trunc('week', {utc_day('run_ts')})::DATE AS week, * FROM album_rows WHERE popularity IS NOT NULL),
weekly AS (SELECT * FROM fetched QUALIFY row_number() OVER (
    PARTITION BY week, id ORDER BY run_ts DESC, popularity DESC, name DESC NULLS LAST) = 1),
chart AS (SELECT week, id, name, popularity, row_number() OVER (PARTITION BY week ORDER BY popularity DESC, id) AS position
    FROM weekly QUALIFY position <= 10)
SELECT c.week, c.position, c.id, c.name, c.popularity, p.position,
    (SELECT min(o.position) FROM chart o WHERE o.id = c.id AND o.week <= c.week),
    (SELECT count(*) FROM chart o WHERE o.id = c.id AND o.week <= c.week)
FROM chart c LEFT JOIN chart p ON p.id = c.id AND p.week = c.week - 7"""

REPORT_MARKET_GENRES_SQL = f"""
WITH {ALBUM_ENTRIES_CTE},
artist_docs AS (SELECT payload FROM landed_artists WHERE json_valid(payload) AND json_type(payload, '$.artists') = 'ARRAY'),
listed AS (SELECT unnest(json_extract(payload, '$.artists[*]')) AS a FROM artist_docs),
artist_genres AS (SELECT DISTINCT a->>'$.id' AS artist_id, genre FROM listed, unnest(json_extract_string(a, '$.genres[*]')) t(genre)
    WHERE a->>'$.id' <> '' AND genre IS NOT NULL),
genres AS (SELECT album_id, genre FROM album_genre_values WHERE genre IS NOT NULL
    UNION SELECT album_id, genre FROM album_credits JOIN artist_genres USING (artist_id)),
markets AS (SELECT DISTINCT album_id, market FROM album_market_values WHERE market IS NOT NULL),
counts AS (SELECT market, genre, count(*) AS albums FROM markets JOIN genres USING (album_id) GROUP BY ALL)
SELECT market, row_number() OVER (PARTITION BY market ORDER BY albums DESC, genre) AS rank, genre, albums
FROM counts QUALIFY rank <= 10"""

SQL = {
    "album_daily_snapshots": ALBUM_DAILY_SNAPSHOTS_SQL,
    "top_markets_all_snapshots": TOP_MARKETS_ALL_SNAPSHOTS_SQL,
    "popularity_movers": POPULARITY_MOVERS_SQL,
    "merge_album_state": MERGE_ALBUM_STATE_SQL,
    "merge_audio_feature_state": MERGE_AUDIO_FEATURE_STATE_SQL,
    "land_raw_documents": LAND_RAW_DOCUMENTS_SQL,
    "report_top_markets": TOP_MARKETS_SQL,
    "report_top_albums": TOP_ALBUMS_SQL,
    "stream_dead_letters": QUARANTINE_MALFORMED_DOCUMENTS_SQL,
    "stream_fetch_error_counts": STREAM_FETCH_ERROR_COUNTS_SQL,
    "stream_top_markets": TOP_MARKETS_SQL,
    "stream_feature_upsert": _FEATURE_UPSERT,
    "structure_incremental": STRUCTURE_INCREMENTAL_SQL,
    "structure_day": STRUCTURE_DAY_SQL,
    "expand_catalog": EXPAND_CATALOG_SQL,
    "scan_album_day": SCAN_ALBUM_DAY_SQL,
    "report_weekly_chart": REPORT_WEEKLY_CHART_SQL,
    "report_market_genres": REPORT_MARKET_GENRES_SQL,
}
