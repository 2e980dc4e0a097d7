"""DuckDB SQL that re-derives the catalog from the raw landed JSON.

These statements state what the catalog queries return in plain SQL over the landed
tables (registered as views under their names).  They share no code with the Spark
jobs: JSON is read with DuckDB's JSON functions, newest-wins is a ``row_number`` window
and positions come from ``range``.  The tests compare every query with its statement.
"""

from __future__ import annotations


def utc_day(column: str) -> str:
    """DuckDB expression for the UTC calendar date of a TIMESTAMPTZ column."""
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def newest(rows: str, key: str, columns: tuple[str, ...], out_key: str | None = None,
           extra_partition: tuple[str, ...] = ()) -> str:
    """One row per key with the values of its newest row: largest run_ts, then the larger
    value of each further column in order, nulls lowest."""
    order = ", ".join(["run_ts DESC"] + [f"{c} DESC NULLS LAST" for c in columns])
    part = ", ".join(extra_partition + (key,))
    head = ", ".join(extra_partition + (f"{key} AS {out_key or key}",) + columns)
    return (f"SELECT {head} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS rn "
            f"FROM {rows}) WHERE rn = 1")


# Usable album entries and tracks of valid album documents (copies of a key once).
ALBUM_ENTRIES_CTE = """
album_docs AS (
  SELECT DISTINCT object_key, run_ts, payload FROM landed_albums
  WHERE json_valid(payload) AND json_type(payload, '$.albums') = 'ARRAY'),
album_elements AS (
  SELECT object_key, run_ts,
         unnest(json_extract(payload, '$.albums[*]')) AS album,
         unnest(range(json_array_length(payload, '$.albums')::BIGINT)) AS position
  FROM album_docs),
album_entries AS (
  SELECT object_key, run_ts, position, album, album->>'$.id' AS album_id
  FROM album_elements WHERE json_type(album) = 'OBJECT' AND album->>'$.id' <> ''),
track_elements AS (
  SELECT object_key, run_ts, position AS album_position, album_id,
         unnest(json_extract(album, '$.tracks.items[*]')) AS track,
         unnest(range(json_array_length(album, '$.tracks.items')::BIGINT)) AS track_position
  FROM album_entries WHERE json_type(album, '$.tracks.items') = 'ARRAY'),
track_entries AS (
  SELECT *, track->>'$.id' AS track_id FROM track_elements
  WHERE json_type(track) = 'OBJECT' AND track->>'$.id' <> ''),
album_rows AS (
  SELECT album_id AS id, run_ts, album->>'$.href' AS href, album->>'$.label' AS label,
         TRY_CAST(album->>'$.popularity' AS BIGINT) AS popularity, album->>'$.release_date' AS release_date,
         album->>'$.name' AS name, album->>'$.uri' AS uri
  FROM album_entries),
track_rows AS (
  SELECT track_id AS id, run_ts, track->>'$.name' AS name,
         TRY_CAST(track->>'$.disc_number' AS BIGINT) AS disc_number,
         TRY_CAST(track->>'$.duration_ms' AS BIGINT) AS duration_ms,
         TRY_CAST(track->>'$.explicit' AS BOOLEAN) AS explicit,
         track->>'$.href' AS href, track->>'$.preview_url' AS preview_url,
         TRY_CAST(track->>'$.track_number' AS BIGINT) AS track_number, track->>'$.uri' AS uri
  FROM track_entries),
album_credit_elements AS (
  SELECT album_id, run_ts, unnest(json_extract(album, '$.artists[*]')) AS a
  FROM album_entries WHERE json_type(album, '$.artists') = 'ARRAY'),
album_credits AS (
  SELECT album_id, run_ts, a->>'$.id' AS artist_id, a->>'$.name' AS name, a->>'$.href' AS href, a->>'$.uri' AS uri
  FROM album_credit_elements WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> ''),
track_credit_elements AS (
  SELECT track_id, run_ts, unnest(json_extract(track, '$.artists[*]')) AS a
  FROM track_entries WHERE json_type(track, '$.artists') = 'ARRAY'),
track_credits AS (
  SELECT track_id, run_ts, a->>'$.id' AS artist_id, a->>'$.name' AS name, a->>'$.href' AS href, a->>'$.uri' AS uri
  FROM track_credit_elements WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> ''),
album_market_values AS (
  SELECT album_id, run_ts, unnest(json_extract_string(album, '$.available_markets[*]')) AS market
  FROM album_entries WHERE json_type(album, '$.available_markets') = 'ARRAY'),
track_market_values AS (
  SELECT track_id, run_ts, unnest(json_extract_string(track, '$.available_markets[*]')) AS market
  FROM track_entries WHERE json_type(track, '$.available_markets') = 'ARRAY'),
album_genre_values AS (
  SELECT album_id, unnest(json_extract_string(album, '$.genres[*]')) AS genre
  FROM album_entries WHERE json_type(album, '$.genres') = 'ARRAY'),
album_image_elements AS (
  SELECT album_id, run_ts, unnest(json_extract(album, '$.images[*]')) AS i
  FROM album_entries WHERE json_type(album, '$.images') = 'ARRAY'),
album_image_rows AS (
  SELECT album_id, run_ts, TRY_CAST(i->>'$.height' AS BIGINT) AS height, TRY_CAST(i->>'$.width' AS BIGINT) AS width,
         i->>'$.url' AS url
  FROM album_image_elements WHERE json_type(i) = 'OBJECT')
"""

FEATURE_COLUMNS = (("acousticness", "DOUBLE"), ("danceability", "DOUBLE"), ("duration_ms", "BIGINT"),
                   ("energy", "DOUBLE"), ("instrumentalness", "DOUBLE"), ("key", "BIGINT"),
                   ("liveness", "DOUBLE"), ("loudness", "DOUBLE"), ("mode", "BIGINT"),
                   ("speechiness", "DOUBLE"), ("time_signature", "BIGINT"), ("valence", "DOUBLE"))
FEATURE_NAMES = tuple(n for n, _ in FEATURE_COLUMNS)
_FEATURE_SELECT = ", ".join(f"TRY_CAST(f->>'$.{n}' AS {t}) AS {n}" for n, t in FEATURE_COLUMNS)


def feature_objects_cte(distinct: bool) -> str:
    """Feature objects of JSON payloads (an object, or each non-null array element)."""
    docs = "SELECT DISTINCT" if distinct else "SELECT"
    return f"""
feature_docs AS ({docs} object_key, track_id, run_ts, payload FROM landed_features WHERE json_valid(payload)),
feature_elements AS (
  SELECT object_key, track_id, run_ts, 0::BIGINT AS position, payload::JSON AS f
  FROM feature_docs WHERE json_type(payload) = 'OBJECT'
  UNION ALL
  SELECT object_key, track_id, run_ts, unnest(range(json_array_length(payload)::BIGINT)) AS position,
         unnest(json_extract(payload, '$[*]')) AS f
  FROM feature_docs WHERE json_type(payload) = 'ARRAY'),
feature_objects AS (
  SELECT object_key, track_id, run_ts, position, f->>'$.id' AS id, {_FEATURE_SELECT}
  FROM feature_elements WHERE json_type(f) = 'OBJECT')
"""


FEATURE_OBJECTS_CTE = feature_objects_cte(distinct=True)
