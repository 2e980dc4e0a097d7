"""Expected-result SQL (DuckDB) for related albums, market changes, the refetch queue and song summaries."""

from __future__ import annotations

from tunefold.functions.schemas import GENRE_FEATURES
from tunefold.operators.analysis import LIST_MEASURES, TRACK_MEASURES, VECTORS
from tunefold.plans.landed_sql import utc_day

RELATED_ALBUMS_SQL = """
WITH items AS (SELECT request_key, unnest(json_extract(payload, '$.items[*]')) AS i FROM landed_discovery
    WHERE entity = 'playlisttracks' AND json_valid(payload) AND request_key IS NOT NULL),
held AS (SELECT DISTINCT request_key, i->>'$.track.album.id' AS album_id FROM items WHERE i->>'$.track.album.id' <> ''),
n AS (SELECT album_id, count(*) AS n FROM held GROUP BY album_id),
pairs AS (SELECT a.album_id, b.album_id AS related_id, count(*) AS shared FROM held a JOIN held b USING (request_key)
    WHERE a.album_id <> b.album_id GROUP BY 1, 2),
rated AS (SELECT p.*, shared / (x.n + y.n - shared) AS similarity FROM pairs p JOIN n x ON x.album_id = p.album_id JOIN n y ON y.album_id = p.related_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY similarity DESC, related_id) AS rank FROM rated)
SELECT album_id, rank::INTEGER, related_id, shared, similarity FROM ranked WHERE rank <= 10"""

SNAPSHOT_MARKET_CHANGES_SQL = f"""
WITH entries AS (SELECT {utc_day('run_ts')} AS day, unnest(json_extract(payload, '$.albums[*]')) AS a FROM landed_rechecks
    WHERE json_valid(payload) AND json_type(payload, '$.albums') = 'ARRAY'),
fetched AS (SELECT DISTINCT a->>'$.id' AS id, day FROM entries WHERE a->>'$.id' <> ''),
listed AS (SELECT DISTINCT id, day, m->>'$' AS market FROM (SELECT a->>'$.id' AS id, day, unnest(json_extract(a, '$.available_markets[*]')) AS m
    FROM entries WHERE a->>'$.id' <> '') WHERE m->>'$' IS NOT NULL),
days AS (SELECT id, day, lag(day) OVER (PARTITION BY id ORDER BY day) AS previous FROM fetched)
SELECT d.id, d.day, d.previous, l.market, 'gained' FROM days d JOIN listed l ON l.id = d.id AND l.day = d.day
    WHERE previous IS NOT NULL AND NOT EXISTS (FROM listed o WHERE o.id = d.id AND o.day = d.previous AND o.market = l.market)
UNION ALL
SELECT d.id, d.day, d.previous, l.market, 'lost' FROM days d JOIN listed l ON l.id = d.id AND l.day = d.previous
    WHERE NOT EXISTS (FROM listed o WHERE o.id = d.id AND o.day = d.day AND o.market = l.market)"""

REFETCH_QUEUE_SQL = """
WITH readable AS (SELECT object_key FROM landed_albums WHERE json_valid(payload) UNION SELECT object_key FROM landed_features WHERE json_valid(payload)
    UNION SELECT object_key FROM landed_artists WHERE json_valid(payload) UNION SELECT object_key FROM landed_discovery WHERE json_valid(payload)),
log AS (SELECT *, status = 200 AND object_key IN (SELECT object_key FROM readable) AS answered FROM fetch_log),
keys AS (SELECT *, request_key AS key FROM log WHERE entity NOT IN ('albums', 'artists')
    UNION ALL SELECT *, unnest(list_distinct(list_filter(string_split(request_key, ','), lambda k: k <> ''))) FROM log WHERE entity IN ('albums', 'artists'))
SELECT entity, key, page_offset, count(*), arg_max_null(error, (requested_at, request_id)) FROM keys GROUP BY ALL HAVING NOT coalesce(bool_or(answered), false)"""


def _measure(name: str) -> str:
    for items, fields in LIST_MEASURES.items():
        for field in fields:
            if name == f"{items}_{field}":
                values = f"'$.{items}[*].{field}" + ("[*]'" if field in VECTORS else "'")
                return f"(SELECT avg(v::DOUBLE) FROM unnest(json_extract_string(payload, {values})) t(v))"
    return f"(payload->>'$.track.{name}')::DOUBLE"


_SONG_COLUMNS = sorted([*TRACK_MEASURES, *[f"{items}_{field}" for items, fields in LIST_MEASURES.items() for field in fields]])
SONG_PROFILES_SQL = f"""
WITH newest AS (SELECT track_id, payload FROM landed_analysis WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY run_ts DESC, object_key DESC) = 1)
SELECT track_id, {', '.join(_measure(name) for name in _SONG_COLUMNS)} FROM newest"""

_SHARED = [name for name in GENRE_FEATURES if name in _SONG_COLUMNS]
LABEL_ANALYSED_TRACKS_SQL = f"""
WITH tracks(track_id, {', '.join(_SONG_COLUMNS)}) AS ({SONG_PROFILES_SQL}),
pairs AS (SELECT t.track_id, s.song_id, s.genre, sqrt({' + '.join(f'pow(t.{c} - s.{c}, 2)' for c in _SHARED)}) AS distance
    FROM tracks t CROSS JOIN genre_profiles s),
near AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY distance, song_id) AS rank FROM pairs
    WHERE distance IS NOT NULL QUALIFY rank <= 13),
tally AS (SELECT track_id, genre, count(*) AS votes, min(rank) AS nearest FROM near GROUP BY ALL)
SELECT track_id, genre, votes FROM tally QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY votes DESC, nearest) = 1"""

SQL = {
    "related_albums": RELATED_ALBUMS_SQL,
    "snapshot_market_changes": SNAPSHOT_MARKET_CHANGES_SQL,
    "refetch_queue": REFETCH_QUEUE_SQL,
    "song_profiles": SONG_PROFILES_SQL,
}
