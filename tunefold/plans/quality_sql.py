"""Expected-result SQL (DuckDB) for the data-quality queries of :mod:`tunefold.plans.quality`."""

from __future__ import annotations

from tunefold.plans.landed_sql import utc_day

# The four landed tables with their entity.
LANDED_DOCUMENTS = (
    "docs AS (SELECT object_key, 'albums' AS entity, run_ts, landed_at, payload FROM landed_albums "
    "UNION ALL SELECT object_key, 'audiofeatures', run_ts, landed_at, payload FROM landed_features "
    "UNION ALL SELECT object_key, 'artists', run_ts, landed_at, payload FROM landed_artists "
    "UNION ALL SELECT object_key, entity, run_ts, landed_at, payload FROM landed_discovery)")

VALIDATE_ALBUM_DOCUMENTS_SQL = (
    "WITH d AS (SELECT DISTINCT object_key, run_ts, payload FROM landed_albums), "
    "v AS (SELECT object_key, run_ts, CASE WHEN json_valid(payload) THEN payload END AS j FROM d), "
    "s AS (SELECT object_key, run_ts, coalesce(json_type(j, '$.albums') = 'ARRAY', false) AS ok, "
    "  CASE WHEN json_type(j, '$.albums') = 'ARRAY' THEN json_extract(j, '$.albums[*]') END AS arr FROM v) "
    "SELECT object_key, run_ts, CASE WHEN ok THEN 'valid' ELSE 'invalid' END AS status, "
    "coalesce((SELECT count(*) FROM unnest(arr) t(a) WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> ''), 0)::INTEGER AS albums, "
    "coalesce((SELECT count(*) FROM unnest(arr) t(a) WHERE json_type(a) = 'NULL'), 0)::INTEGER AS null_albums FROM s")
QUARANTINE_MALFORMED_DOCUMENTS_SQL = (
    f"WITH {LANDED_DOCUMENTS} SELECT DISTINCT object_key, entity, run_ts, landed_at, length(payload)::BIGINT AS payload_chars "
    "FROM docs WHERE NOT json_valid(payload)")
DUPLICATE_LANDINGS_SQL = (
    f"WITH {LANDED_DOCUMENTS} SELECT object_key, max(entity) AS entity, count(*) AS copies FROM docs "
    "GROUP BY object_key HAVING count(*) > 1")
LATE_LANDINGS_SQL = (
    f"WITH {LANDED_DOCUMENTS} SELECT DISTINCT object_key, entity, {utc_day('run_ts')} AS run_date, "
    f"{utc_day('landed_at')} AS landed_date, ({utc_day('landed_at')} - {utc_day('run_ts')})::INTEGER AS days_late "
    f"FROM docs WHERE {utc_day('landed_at')} > {utc_day('run_ts')}")
FAILED_REQUESTS_SQL = ("SELECT request_id, entity, request_key, page_offset, run_ts, status, error FROM fetch_log "
                       "WHERE status IS NULL OR status <> 200")
FETCH_ERROR_SUMMARY_SQL = (
    f"SELECT entity, {utc_day('run_ts')} AS run_date, count(*) AS requests, "
    "count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures, "
    "count(*) FILTER (WHERE status = 429) AS rate_limited, count(*) FILTER (WHERE status IS NULL) AS timeouts, "
    "count(*) FILTER (WHERE status IS NULL OR status <> 200) / count(*) AS failure_share "
    "FROM fetch_log GROUP BY ALL")
ARTIST_PROFILES_SQL = (
    "WITH d AS (SELECT DISTINCT object_key, run_ts, payload FROM landed_artists "
    "WHERE json_valid(payload) AND json_type(payload, '$.artists') = 'ARRAY'), "
    "e AS (SELECT run_ts, unnest(json_extract(payload, '$.artists[*]')) AS a FROM d), "
    "r AS (SELECT a->>'$.id' AS artist_id, run_ts, a->>'$.name' AS name, TRY_CAST(a->>'$.popularity' AS BIGINT) AS popularity, "
    "TRY_CAST(a->>'$.followers.total' AS BIGINT) AS followers, "
    "coalesce((SELECT count(DISTINCT g) FROM unnest(json_extract_string(a, '$.genres[*]')) t(g) WHERE g IS NOT NULL), 0)::INTEGER AS genre_count "
    "FROM e WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> '') "
    "SELECT artist_id, name, popularity, followers, genre_count FROM (SELECT *, row_number() OVER (PARTITION BY artist_id "
    "ORDER BY run_ts DESC, name DESC NULLS LAST, popularity DESC NULLS LAST, followers DESC NULLS LAST, genre_count DESC) AS rn FROM r) WHERE rn = 1")

DAILY_COLLECTION_VOLUME_SQL = (
    f"WITH {LANDED_DOCUMENTS} SELECT entity, {utc_day('run_ts')} AS run_date, count(*) AS documents, "
    "count(DISTINCT object_key) AS distinct_keys, count(*) - count(DISTINCT object_key) AS repeated, "
    "count(DISTINCT object_key) FILTER (WHERE NOT json_valid(payload)) AS malformed FROM docs GROUP BY ALL")
GENRE_ARTIST_COUNTS_SQL = (
    "WITH d AS (SELECT DISTINCT object_key, payload FROM landed_artists "
    "WHERE json_valid(payload) AND json_type(payload, '$.artists') = 'ARRAY'), "
    "a AS (SELECT unnest(json_extract(payload, '$.artists[*]')) AS a FROM d), "
    "g AS (SELECT DISTINCT a->>'$.id' AS artist_id, genre FROM a, unnest(json_extract_string(a, '$.genres[*]')) t(genre) "
    "WHERE json_type(a) = 'OBJECT' AND a->>'$.id' <> '' AND json_type(a, '$.genres') = 'ARRAY' AND genre IS NOT NULL) "
    "SELECT genre, count(*) AS artists FROM g GROUP BY genre")

SQL = {
    "validate_album_documents": VALIDATE_ALBUM_DOCUMENTS_SQL,
    "quarantine_malformed_documents": QUARANTINE_MALFORMED_DOCUMENTS_SQL,
    "duplicate_landings": DUPLICATE_LANDINGS_SQL,
    "late_landings": LATE_LANDINGS_SQL,
    "failed_requests": FAILED_REQUESTS_SQL,
    "fetch_error_summary": FETCH_ERROR_SUMMARY_SQL,
    "artist_profiles": ARTIST_PROFILES_SQL,
    "daily_collection_volume": DAILY_COLLECTION_VOLUME_SQL,
    "genre_artist_counts": GENRE_ARTIST_COUNTS_SQL,
}
