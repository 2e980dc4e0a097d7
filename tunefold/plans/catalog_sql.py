"""Expected-result SQL (DuckDB) for the catalog queries of :mod:`tunefold.plans.catalog`."""

from __future__ import annotations

from tunefold.plans.landed_sql import ALBUM_ENTRIES_CTE, FEATURE_NAMES, FEATURE_OBJECTS_CTE, newest

ALBUM_COLUMNS = ("href", "label", "popularity", "release_date", "name", "uri")
TRACK_COLUMNS = ("name", "disc_number", "duration_ms", "explicit", "href", "preview_url", "track_number", "uri")

_W = f"WITH {ALBUM_ENTRIES_CTE}"

NORMALIZED_ALBUMS = newest("album_rows", "id", ALBUM_COLUMNS, "media_id")
NORMALIZED_TRACKS = newest("track_rows", "id", TRACK_COLUMNS, "media_id")
NORMALIZED_ARTISTS = newest("track_credits", "artist_id", ("name", "href", "uri"))
ALBUM_MARKET_LINKS = "SELECT DISTINCT album_id AS media_id, market, 'album' AS media_type FROM album_market_values WHERE market IS NOT NULL"
ALBUM_ARTIST_LINKS = "SELECT DISTINCT album_id AS media_id, artist_id, 'album' AS media_type FROM album_credits"

EXPLODED_ALBUMS_SQL = f"{_W} SELECT DISTINCT object_key, position::INTEGER AS position, album_id, run_ts FROM album_entries"
EXPLODED_TRACKS_SQL = (f"{_W} SELECT DISTINCT object_key, album_position::INTEGER AS album_position, "
                       "track_position::INTEGER AS track_position, album_id, track_id, run_ts FROM track_entries")
NORMALIZED_ALBUMS_SQL = f"{_W} {NORMALIZED_ALBUMS}"
ALBUM_GENRES_SQL = f"{_W} SELECT DISTINCT album_id AS media_id, genre, 'album' AS media_type FROM album_genre_values WHERE genre IS NOT NULL"
ALBUM_IMAGES_SQL = (f"{_W} SELECT album_id AS media_id, height, width, url, 'album' AS media_type FROM ("
                    "SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY run_ts DESC, height DESC NULLS LAST, "
                    "width DESC NULLS LAST, url DESC NULLS LAST) AS rn FROM album_image_rows) WHERE rn = 1")
ALBUM_MARKETS_SQL = f"{_W} {ALBUM_MARKET_LINKS}"
ALBUM_ARTISTS_SQL = f"{_W} {ALBUM_ARTIST_LINKS}"
ALBUM_TRACKS_SQL = f"{_W} SELECT DISTINCT album_id, track_id FROM track_entries"
TRACK_MARKETS_SQL = f"{_W} SELECT DISTINCT track_id AS media_id, market, 'track' AS media_type FROM track_market_values WHERE market IS NOT NULL"
TRACK_ARTISTS_SQL = f"{_W} SELECT DISTINCT track_id AS media_id, artist_id, 'track' AS media_type FROM track_credits"
NORMALIZED_TRACKS_SQL = f"{_W} {NORMALIZED_TRACKS}"
NORMALIZED_ARTISTS_SQL = f"{_W} {NORMALIZED_ARTISTS}"
ALL_ARTISTS_SQL = (f"{_W}, credits AS (SELECT run_ts, artist_id, name, href, uri FROM album_credits "
                   "UNION ALL SELECT run_ts, artist_id, name, href, uri FROM track_credits) "
                   + newest("credits", "artist_id", ("name", "href", "uri")))
NORMALIZED_AUDIO_FEATURES_SQL = (f"WITH {FEATURE_OBJECTS_CTE}, keyed AS (SELECT * FROM feature_objects WHERE id <> '') "
                                 + newest("keyed", "id", FEATURE_NAMES, "media_id"))
MEDIA_LINKS_SQL = (f"{_W} SELECT DISTINCT album_id AS media_id, 'artist' AS link, artist_id AS value, 'album' AS media_type FROM album_credits "
                   "UNION SELECT DISTINCT track_id, 'artist', artist_id, 'track' FROM track_credits "
                   "UNION SELECT DISTINCT album_id, 'market', market, 'album' FROM album_market_values WHERE market IS NOT NULL "
                   "UNION SELECT DISTINCT track_id, 'market', market, 'track' FROM track_market_values WHERE market IS NOT NULL")
MARKET_ALBUMS_SQL = (f"{_W}, a AS ({NORMALIZED_ALBUMS}), m AS ({ALBUM_MARKET_LINKS}) "
                     "SELECT m.market, m.media_id, a.name, a.popularity FROM m JOIN a ON m.media_id = a.media_id")
MARKET_RELEASE_COUNTS_SQL = (f"{_W}, a AS ({NORMALIZED_ALBUMS}), m AS ({ALBUM_MARKET_LINKS}) "
                             "SELECT m.market, count(*) AS release_count FROM m JOIN a ON m.media_id = a.media_id GROUP BY m.market")
TOP_MARKETS_SQL = (f"{_W}, a AS ({NORMALIZED_ALBUMS}), m AS ({ALBUM_MARKET_LINKS}) "
                   "SELECT m.market, count(*) AS release_count FROM m JOIN a ON m.media_id = a.media_id "
                   "GROUP BY m.market ORDER BY release_count DESC, m.market ASC LIMIT 10")
ALBUM_CREDITS_SQL = (f"{_W}, a AS ({NORMALIZED_ALBUMS}), l AS ({ALBUM_ARTIST_LINKS}), r AS ({NORMALIZED_ARTISTS}) "
                     "SELECT a.media_id, l.artist_id, a.name AS album_name, a.popularity, r.name AS artist_name "
                     "FROM a JOIN l ON a.media_id = l.media_id JOIN r ON l.artist_id = r.artist_id")
TOP_ALBUMS_SQL = (f"{_W}, a AS ({NORMALIZED_ALBUMS}), l AS ({ALBUM_ARTIST_LINKS}), r AS ({NORMALIZED_ARTISTS}) "
                  "SELECT a.name AS album_name, a.popularity, r.name AS artist_name "
                  "FROM a JOIN l ON a.media_id = l.media_id JOIN r ON l.artist_id = r.artist_id "
                  "ORDER BY a.popularity DESC NULLS LAST, album_name ASC, artist_name ASC LIMIT 10")

SQL = {
    "explode_albums": EXPLODED_ALBUMS_SQL,
    "explode_tracks": EXPLODED_TRACKS_SQL,
    "normalize_albums": NORMALIZED_ALBUMS_SQL,
    "normalize_album_genres": ALBUM_GENRES_SQL,
    "normalize_album_images": ALBUM_IMAGES_SQL,
    "normalize_album_markets": ALBUM_MARKETS_SQL,
    "normalize_album_artists": ALBUM_ARTISTS_SQL,
    "normalize_album_tracks": ALBUM_TRACKS_SQL,
    "normalize_track_markets": TRACK_MARKETS_SQL,
    "normalize_track_artists": TRACK_ARTISTS_SQL,
    "normalize_tracks": NORMALIZED_TRACKS_SQL,
    "normalize_artists": NORMALIZED_ARTISTS_SQL,
    "all_artists": ALL_ARTISTS_SQL,
    "normalize_audio_features": NORMALIZED_AUDIO_FEATURES_SQL,
    "media_links": MEDIA_LINKS_SQL,
    "market_albums": MARKET_ALBUMS_SQL,
    "market_release_counts": MARKET_RELEASE_COUNTS_SQL,
    "top_markets": TOP_MARKETS_SQL,
    "album_credits": ALBUM_CREDITS_SQL,
    "top_albums": TOP_ALBUMS_SQL,
}
