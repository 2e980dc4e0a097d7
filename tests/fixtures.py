"""Small landed tables built in the tests.  All ids, names and payloads here are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
LANDED_SCHEMA = "object_key string, run_ts timestamp, landed_at timestamp, payload string"
FEATURE_SCHEMA = "object_key string, track_id string, run_ts timestamp, landed_at timestamp, payload string"


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def album(aid, popularity=50, markets=("AA", "BB"), genres=("rock",), images=None, artists=("ar1",),
          tracks=None, name=None):
    return {
        "id": aid, "name": name or f"Album {aid}", "label": "Label", "popularity": popularity,
        "release_date": "2001-02-03", "href": f"h/{aid}", "uri": f"u:{aid}",
        "genres": list(genres), "available_markets": list(markets),
        "images": images if images is not None else [{"height": 64, "width": 64, "url": f"i/{aid}/64"}],
        "artists": [{"id": a, "name": f"Artist {a}", "href": f"h/{a}", "uri": f"u:{a}"} for a in artists],
        "tracks": {"items": tracks if tracks is not None else [track(f"{aid}-t1")]},
    }


def track(tid, duration=1000, explicit=False, markets=("AA",), artists=("ar1",)):
    return {"id": tid, "name": f"Track {tid}", "disc_number": 1, "duration_ms": duration, "explicit": explicit,
            "href": f"h/{tid}", "preview_url": None, "track_number": 1, "uri": f"u:{tid}",
            "available_markets": list(markets),
            "artists": [{"id": a, "name": f"Artist {a}", "href": f"h/{a}", "uri": f"u:{a}"} for a in artists]}


def album_doc(key, run, albums, landed=None):
    payload = albums if isinstance(albums, str) else json.dumps({"albums": albums})
    return (key, run, landed or run, payload)
