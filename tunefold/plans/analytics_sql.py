"""Expected-result SQL (DuckDB) for the analytics queries of :mod:`tunefold.plans.analytics`."""

from __future__ import annotations

from tunefold.plans.catalog_sql import (ALBUM_ARTIST_LINKS, ALBUM_MARKET_LINKS, NORMALIZED_ALBUMS,
                                        NORMALIZED_TRACKS)
from tunefold.plans.discovery_sql import _DOCS, _PLAYLIST_ALBUM_IDS, _PLAYLIST_REFS
from tunefold.plans.landed_sql import ALBUM_ENTRIES_CTE, FEATURE_NAMES, FEATURE_OBJECTS_CTE, newest

_W = f"WITH {ALBUM_ENTRIES_CTE}"
_TRACK_MARKETS = "SELECT DISTINCT track_id AS media_id, market FROM track_market_values WHERE market IS NOT NULL"
_FEATURES = ("keyed AS (SELECT * FROM feature_objects WHERE id <> ''), "
             f"feats AS ({newest('keyed', 'id', FEATURE_NAMES, 'media_id')})")
_ALL_ARTISTS = ("credits AS (SELECT run_ts, artist_id, name, href, uri FROM album_credits "
                "UNION ALL SELECT run_ts, artist_id, name, href, uri FROM track_credits), "
                f"everyone AS ({newest('credits', 'artist_id', ('name', 'href', 'uri'))})")

ALBUM_RUNTIME_SQL = (f"{_W}, a AS ({NORMALIZED_ALBUMS}), t AS ({NORMALIZED_TRACKS}), "
                     "l AS (SELECT DISTINCT album_id, track_id FROM track_entries), "
                     "agg AS (SELECT l.album_id, count(DISTINCT l.track_id) AS track_count, sum(t.duration_ms) AS total "
                     "FROM l LEFT JOIN t ON l.track_id = t.media_id GROUP BY l.album_id) "
                     "SELECT a.media_id, coalesce(agg.track_count, 0) AS track_count, agg.total::BIGINT AS total_duration_ms "
                     "FROM a LEFT JOIN agg ON a.media_id = agg.album_id")
EXPLICIT_SHARE_BY_MARKET_SQL = (f"{_W}, t AS ({NORMALIZED_TRACKS}), m AS ({_TRACK_MARKETS}) "
                                "SELECT m.market, count(DISTINCT m.media_id) AS tracks, "
                                "count(DISTINCT m.media_id) FILTER (WHERE t.explicit) AS explicit_tracks, "
                                "count(DISTINCT m.media_id) FILTER (WHERE t.explicit) / count(DISTINCT m.media_id) AS explicit_share "
                                "FROM m LEFT JOIN t ON m.media_id = t.media_id GROUP BY m.market")
RELEASE_YEAR_COUNTS_SQL = (f"{_W}, a AS ({NORMALIZED_ALBUMS}) SELECT CASE WHEN regexp_matches(release_date, '^[0-9]{{4}}') "
                           "THEN substr(release_date, 1, 4)::INTEGER END AS release_year, count(*) AS albums, "
                           "count(*) FILTER (WHERE regexp_matches(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')) AS full_dates "
                           "FROM a GROUP BY ALL")
ARTIST_ALBUM_COUNTS_SQL = (f"{_W}, {_ALL_ARTISTS}, l AS ({ALBUM_ARTIST_LINKS}) "
                           "SELECT l.artist_id, e.name, count(DISTINCT l.media_id) AS albums FROM l "
                           "LEFT JOIN everyone e ON l.artist_id = e.artist_id GROUP BY l.artist_id, e.name")
MARKET_CATALOG_COVERAGE_SQL = (f"{_W}, am AS ({ALBUM_MARKET_LINKS}), tm AS ({_TRACK_MARKETS}), "
                               "a AS (SELECT market, count(DISTINCT media_id) AS albums FROM am GROUP BY market), "
                               "t AS (SELECT market, count(DISTINCT media_id) AS tracks FROM tm GROUP BY market) "
                               "SELECT coalesce(a.market, t.market) AS market, coalesce(albums, 0) AS albums, "
                               "coalesce(tracks, 0) AS tracks FROM a FULL OUTER JOIN t ON a.market = t.market")
TRACKS_WITH_FEATURES_SQL = (f"{_W}, {FEATURE_OBJECTS_CTE}, {_FEATURES}, t AS ({NORMALIZED_TRACKS}) "
                            "SELECT t.media_id, t.name, t.duration_ms, f.duration_ms AS feature_duration_ms, f.danceability, "
                            "f.energy, f.valence FROM t JOIN feats f ON t.media_id = f.media_id")
TRACKS_MISSING_FEATURES_SQL = (f"{_W}, {FEATURE_OBJECTS_CTE}, {_FEATURES}, t AS ({NORMALIZED_TRACKS}) "
                               "SELECT media_id, name FROM t WHERE media_id NOT IN (SELECT media_id FROM feats)")
MOST_PLAYLISTED_ALBUMS_SQL = (f"{_W}, {_DOCS}, {_PLAYLIST_REFS}, p AS ({_PLAYLIST_ALBUM_IDS}), a AS ({NORMALIZED_ALBUMS}) "
                              "SELECT p.album_id, p.playlists, a.name FROM p LEFT JOIN a ON p.album_id = a.media_id "
                              "ORDER BY p.playlists DESC, p.album_id ASC LIMIT 10")
UNFETCHED_ALBUM_IDS_SQL = (f"{_W}, {_DOCS}, {_PLAYLIST_REFS}, p AS ({_PLAYLIST_ALBUM_IDS}), a AS ({NORMALIZED_ALBUMS}) "
                           "SELECT album_id, playlists FROM p WHERE album_id NOT IN (SELECT media_id FROM a)")

SQL = {
    "album_runtime": ALBUM_RUNTIME_SQL,
    "explicit_share_by_market": EXPLICIT_SHARE_BY_MARKET_SQL,
    "release_year_counts": RELEASE_YEAR_COUNTS_SQL,
    "artist_album_counts": ARTIST_ALBUM_COUNTS_SQL,
    "market_catalog_coverage": MARKET_CATALOG_COVERAGE_SQL,
    "tracks_with_features": TRACKS_WITH_FEATURES_SQL,
    "tracks_missing_features": TRACKS_MISSING_FEATURES_SQL,
    "most_playlisted_albums": MOST_PLAYLISTED_ALBUMS_SQL,
    "unfetched_album_ids": UNFETCHED_ALBUM_IDS_SQL,
}
