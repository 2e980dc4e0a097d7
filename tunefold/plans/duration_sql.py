"""Expected-result SQL (DuckDB) for the regression inputs of :mod:`tunefold.plans.duration`.

The forest itself is learned and has no SQL statement; its inputs, split and the
categorical decision do."""

from __future__ import annotations

from tunefold.plans.landed_sql import feature_objects_cte

_INPUTS = ("acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness")
_ALL_OBJECTS = feature_objects_cte(distinct=False)
_LINES = ("lines AS (SELECT id, " + ", ".join(_INPUTS) + ", duration_ms AS duration FROM feature_objects)")
_ROWS = ("rows AS (SELECT *, ('0x' || substr(md5('123:' || id), 1, 8))::BIGINT % 10000 AS bucket FROM lines "
         "WHERE id <> '' AND " + " AND ".join(f"{c} IS NOT NULL" for c in _INPUTS + ("duration",)) + "), "
         "split_rows AS (SELECT *, CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS split FROM rows)")

SCAN_AUDIO_FEATURES_SQL = (f"WITH {feature_objects_cte(distinct=True)} SELECT object_key, position::INTEGER AS position, id, "
                           "acousticness, danceability, duration_ms, energy, instrumentalness, key, liveness, loudness, mode, "
                           "speechiness, time_signature, valence FROM feature_objects")
SCAN_FEATURE_LINES_SQL = f"WITH {_ALL_OBJECTS}, {_LINES} SELECT * FROM lines"
ASSEMBLE_DURATION_FEATURES_SQL = (f"WITH {_ALL_OBJECTS}, {_LINES}, {_ROWS} SELECT id, [" + ", ".join(_INPUTS)
                                  + "]::DOUBLE[] AS features, duration::DOUBLE AS label FROM split_rows")
TRAIN_TEST_SPLIT_SQL = f"WITH {_ALL_OBJECTS}, {_LINES}, {_ROWS} SELECT DISTINCT id, bucket::INTEGER AS bucket, split FROM split_rows"
SPLIT_SIZES_SQL = f"WITH {_ALL_OBJECTS}, {_LINES}, {_ROWS} SELECT split, count(*) AS rows FROM split_rows GROUP BY split"
INDEX_CATEGORICALS_SQL = (f"WITH {_ALL_OBJECTS}, {_LINES}, {_ROWS}, train AS (SELECT * FROM split_rows WHERE split = 'train'), "
                          "c AS (SELECT " + ", ".join(f"count(DISTINCT {c}) AS {c}" for c in _INPUTS) + " FROM train) "
                          + " UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS position, {c} AS distinct_values, {c} <= 4 AS categorical FROM c"
                                               for i, c in enumerate(_INPUTS)))

SQL = {
    "scan_audio_features": SCAN_AUDIO_FEATURES_SQL,
    "scan_feature_lines": SCAN_FEATURE_LINES_SQL,
    "assemble_duration_features": ASSEMBLE_DURATION_FEATURES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "index_categoricals": INDEX_CATEGORICALS_SQL,
}
