"""Expected-result SQL (DuckDB) for the discovery queries of :mod:`tunefold.plans.discovery`."""

from __future__ import annotations

from tunefold.plans.landed_sql import ALBUM_ENTRIES_CTE

# Discovery documents that parse as JSON, each object_key once.
_DOCS = ("disc AS (SELECT DISTINCT object_key, entity, request_key, page_offset, run_ts, payload "
         "FROM landed_discovery WHERE json_valid(payload))")
_CATEGORY_IDS = ("SELECT DISTINCT c->>'$.id' AS category_id FROM (SELECT unnest(json_extract(payload, '$.categories.items[*]')) AS c "
                 "FROM disc WHERE entity = 'categories' AND json_type(payload, '$.categories.items') = 'ARRAY') "
                 "WHERE json_type(c) = 'OBJECT' AND c->>'$.id' <> ''")
_CATEGORY_PLAYLISTS = ("SELECT DISTINCT p->>'$.owner.id' AS owner_id, p->>'$.id' AS playlist_id FROM ("
                       "SELECT unnest(json_extract(payload, '$.playlists.items[*]')) AS p FROM disc "
                       "WHERE entity = 'catnewreleases' AND json_type(payload, '$.playlists.items') = 'ARRAY') "
                       "WHERE json_type(p) = 'OBJECT' AND p->>'$.owner.id' <> '' AND p->>'$.id' <> ''")
_USER_PLAYLISTS = ("SELECT DISTINCT p->>'$.owner.id' AS owner_id, p->>'$.id' AS playlist_id FROM ("
                   "SELECT unnest(json_extract(payload, '$.items[*]')) AS p FROM disc "
                   "WHERE entity = 'userplaylists' AND json_type(payload, '$.items') = 'ARRAY') "
                   "WHERE json_type(p) = 'OBJECT' AND p->>'$.owner.id' <> '' AND p->>'$.id' <> ''")
_PLAYLIST_REFS = ("refs AS (SELECT request_key, i->>'$.track.album.id' AS album_id FROM ("
                  "SELECT request_key, unnest(json_extract(payload, '$.items[*]')) AS i FROM disc "
                  "WHERE entity = 'playlisttracks' AND json_type(payload, '$.items') = 'ARRAY') "
                  "WHERE json_type(i) = 'OBJECT' AND i->>'$.track.album.id' <> '')")
_PLAYLIST_ALBUM_IDS = "SELECT album_id, count(DISTINCT request_key) AS playlists FROM refs GROUP BY album_id"
_FIRST_TRACK_ARTISTS = ("first_tracks AS (SELECT json_extract(album, '$.tracks.items[0]') AS t FROM album_entries "
                        "WHERE json_type(album, '$.tracks.items[0]') = 'OBJECT'), "
                        "fta AS (SELECT DISTINCT t->>'$.id' AS track_id, a->>'$.id' AS artist_id FROM ("
                        "SELECT t, unnest(json_extract(t, '$.artists[*]')) AS a FROM first_tracks "
                        "WHERE t->>'$.id' <> '' AND json_type(t, '$.artists') = 'ARRAY') "
                        "WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> '')")

CATEGORY_IDS_SQL = f"WITH {_DOCS} {_CATEGORY_IDS}"
CATEGORY_PLAYLISTS_SQL = f"WITH {_DOCS} {_CATEGORY_PLAYLISTS}"
USER_PLAYLISTS_SQL = f"WITH {_DOCS} {_USER_PLAYLISTS}"
PLAYLIST_ALBUM_IDS_SQL = f"WITH {_DOCS}, {_PLAYLIST_REFS} {_PLAYLIST_ALBUM_IDS}"
FIRST_TRACK_ARTISTS_SQL = f"WITH {ALBUM_ENTRIES_CTE}, {_FIRST_TRACK_ARTISTS} SELECT track_id, artist_id FROM fta"
DISCOVERY_FRONTIER_SQL = (
    f"WITH {ALBUM_ENTRIES_CTE}, {_DOCS}, {_PLAYLIST_REFS}, {_FIRST_TRACK_ARTISTS} "
    f"SELECT 'category' AS hop, category_id AS key FROM ({_CATEGORY_IDS}) "
    f"UNION SELECT 'playlist', owner_id || '~' || playlist_id FROM ({_CATEGORY_PLAYLISTS}) "
    f"UNION SELECT 'playlist', owner_id || '~' || playlist_id FROM ({_USER_PLAYLISTS}) "
    "UNION SELECT 'album', album_id FROM refs "
    "UNION SELECT 'artist', artist_id FROM fta UNION SELECT 'track', track_id FROM fta")
NEXT_PAGE_OFFSETS_SQL = (
    f"WITH {_DOCS}, keys AS (SELECT DISTINCT owner_id || '~' || playlist_id AS request_key FROM ({_CATEGORY_PLAYLISTS})), "
    "hist AS (SELECT request_key, max(page_offset) AS last_offset FROM fetch_log "
    "WHERE entity = 'playlisttracks' AND status = 200 GROUP BY request_key) "
    "SELECT k.request_key, coalesce(h.last_offset + 50, 0)::BIGINT AS next_offset FROM keys k LEFT JOIN hist h USING (request_key)")
ENRICH_KEYS_SQL = (
    f"WITH {ALBUM_ENTRIES_CTE}, {_DOCS}, {_PLAYLIST_REFS}, keys AS (SELECT DISTINCT album_id FROM refs), "
    "holders AS (SELECT album_id, object_key FROM (SELECT album_id, object_key, row_number() OVER "
    "(PARTITION BY album_id ORDER BY run_ts DESC, object_key DESC) AS rn FROM album_entries) WHERE rn = 1) "
    "SELECT k.album_id, h.object_key, CASE WHEN h.object_key IS NULL THEN 'not found' END AS error "
    "FROM keys k LEFT JOIN holders h USING (album_id)")

SQL = {
    "category_ids": CATEGORY_IDS_SQL,
    "category_playlists": CATEGORY_PLAYLISTS_SQL,
    "user_playlists": USER_PLAYLISTS_SQL,
    "playlist_album_ids": PLAYLIST_ALBUM_IDS_SQL,
    "first_track_artists": FIRST_TRACK_ARTISTS_SQL,
    "discovery_frontier": DISCOVERY_FRONTIER_SQL,
    "next_page_offsets": NEXT_PAGE_OFFSETS_SQL,
    "enrich_keys": ENRICH_KEYS_SQL,
}
