"""Expected-result SQL (DuckDB) for the genre-classification queries of :mod:`tunefold.plans.genres`.

The neighbour search here is the brute-force definition: every test point against every
training point, ranked by distance then id.  It is meant for checking on small tables.
"""

from __future__ import annotations

from tunefold.functions.schemas import GENRE_FEATURES


def _split_expr(key: str, seed: int, cut: int) -> str:
    return (f"CASE WHEN ('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT % 10000 >= {cut} "
            "THEN 'test' ELSE 'train' END")


_COLS = ", ".join(GENRE_FEATURES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in GENRE_FEATURES)
_DIST = "sqrt(" + " + ".join(f"(t.{c} - r.{c}) * (t.{c} - r.{c})" for c in GENRE_FEATURES) + ")"
_POINTS = (f"pts AS (SELECT song_id AS id, genre AS label, {_COLS}, {_split_expr('song_id', 123, 6700)} AS split "
           f"FROM genre_profiles WHERE genre IS NOT NULL AND {_COMPLETE}), "
           "test AS (SELECT * FROM pts WHERE split = 'test'), train AS (SELECT * FROM pts WHERE split = 'train')")


def _neighbours(k: int) -> str:
    return (f"nn AS (SELECT t.id AS test_id, r.id AS train_id, {_DIST} AS distance, r.label, "
            "row_number() OVER (PARTITION BY t.id ORDER BY distance, r.id) AS rank FROM test t, train r "
            f"QUALIFY rank <= {k})")


_VOTE = ("tally AS (SELECT test_id, label, count(*) AS votes, min(rank) AS best FROM nn GROUP BY ALL), "
         "vote AS (SELECT test_id, label AS prediction, votes FROM (SELECT *, row_number() OVER "
         "(PARTITION BY test_id ORDER BY votes DESC, best ASC) AS rn FROM tally) WHERE rn = 1), "
         "pred AS (SELECT t.id, t.label, v.prediction FROM test t LEFT JOIN vote v ON t.id = v.test_id)")

SCAN_LABELLED_VECTORS_SQL = f"SELECT song_id AS id, [{_COLS}]::DOUBLE[] AS features, genre AS label FROM genre_profiles"
KNN_SPLIT_SIZES_SQL = f"WITH {_POINTS} SELECT split, count(*) AS rows FROM pts GROUP BY split"
NEAREST_NEIGHBOURS_SQL = f"WITH {_POINTS}, {_neighbours(13)} SELECT test_id, rank::INTEGER AS rank, train_id, distance, label FROM nn"
MAJORITY_VOTE_SQL = f"WITH {_POINTS}, {_neighbours(13)}, {_VOTE} SELECT test_id, prediction, votes::INTEGER AS votes FROM vote"
KNN_CLASSIFY_SQL = f"WITH {_POINTS}, {_neighbours(13)}, {_VOTE} SELECT id, label, prediction FROM pred"
KNN_ACCURACY_SQL = (f"WITH {_POINTS}, {_neighbours(13)}, {_VOTE} SELECT count(*) AS total, "
                    "count(*) FILTER (WHERE label = prediction) AS correct, "
                    "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy, "
                    "CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy_pct FROM pred")
CONFUSION_MATRIX_SQL = (f"WITH {_POINTS}, {_neighbours(13)}, {_VOTE}, "
                        "labels AS (SELECT label AS l FROM pred UNION SELECT prediction FROM pred WHERE prediction IS NOT NULL) "
                        "SELECT a.l AS label, b.l AS prediction, "
                        "(SELECT count(*) FROM pred p WHERE p.label = a.l AND p.prediction = b.l) AS count "
                        "FROM labels a, labels b")
KNN_K_SWEEP_SQL = (f"WITH {_POINTS}, {_neighbours(25)}, ks AS (SELECT unnest(range(1, 26)) AS k), "
                   "tally AS (SELECT k, test_id, label, count(*) AS votes, min(rank) AS best FROM nn, ks WHERE rank <= k GROUP BY ALL), "
                   "vote AS (SELECT k, test_id, label AS prediction FROM (SELECT *, row_number() OVER "
                   "(PARTITION BY k, test_id ORDER BY votes DESC, best ASC) AS rn FROM tally) WHERE rn = 1) "
                   "SELECT ks.k::INTEGER AS k, count(*) FILTER (WHERE t.label = v.prediction) AS correct, count(*) AS total, "
                   "100.0 * count(*) FILTER (WHERE t.label = v.prediction) / count(*) AS accuracy_pct "
                   "FROM ks, test t LEFT JOIN vote v ON v.test_id = t.id AND v.k = ks.k GROUP BY ks.k")
CLASSIFY_GENRES_KNN_SQL = (f"WITH {_POINTS}, {_neighbours(13)}, {_VOTE} SELECT (SELECT count(*) FROM train) AS train_rows, "
                           "count(*) AS test_rows, count(*) FILTER (WHERE label = prediction) AS correct, "
                           "CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy_pct FROM pred")

SQL = {
}
