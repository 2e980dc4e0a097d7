"""Declared schemas of the landed JSON documents.

Payloads are parsed with these schemas instead of a schema-inference pass: inference
costs a full extra read, and on dirty data it guesses wrong (an always-empty track list
would be inferred as an array of strings).
"""

from __future__ import annotations

ARTIST_CREDIT = "struct<id:string,name:string,href:string,uri:string>"

TRACK = (
    "struct<id:string,name:string,disc_number:bigint,duration_ms:bigint,explicit:boolean,"
    "href:string,preview_url:string,track_number:bigint,uri:string,"
    f"available_markets:array<string>,artists:array<{ARTIST_CREDIT}>>"
)

IMAGE = "struct<height:bigint,width:bigint,url:string>"

ALBUM = (
    "struct<id:string,href:string,label:string,popularity:bigint,release_date:string,"
    "name:string,uri:string,genres:array<string>,available_markets:array<string>,"
    f"images:array<{IMAGE}>,artists:array<{ARTIST_CREDIT}>,tracks:struct<items:array<{TRACK}>>>"
)

ALBUM_DOCUMENT = f"struct<albums:array<{ALBUM}>>"

# The twelve audio measures of a feature object, in table order.
FEATURE_MEASURES = (
    ("acousticness", "double"), ("danceability", "double"), ("duration_ms", "bigint"),
    ("energy", "double"), ("instrumentalness", "double"), ("key", "bigint"),
    ("liveness", "double"), ("loudness", "double"), ("mode", "bigint"),
    ("speechiness", "double"), ("time_signature", "bigint"), ("valence", "double"),
)
FEATURE_NAMES = tuple(name for name, _ in FEATURE_MEASURES)

FEATURE_OBJECT = "struct<id:string," + ",".join(f"{n}:{t}" for n, t in FEATURE_MEASURES) + ">"

ARTIST_PROFILE = (
    "struct<id:string,name:string,type:string,href:string,uri:string,popularity:bigint,"
    f"genres:array<string>,images:array<{IMAGE}>,followers:struct<total:bigint,href:string>,"
    "external_urls:map<string,string>>"
)
ARTIST_DOCUMENT = f"struct<artists:array<{ARTIST_PROFILE}>>"

CATEGORY_PAGE = "struct<categories:struct<items:array<struct<id:string,name:string,href:string>>>>"
CATEGORY_PLAYLISTS = (
    "struct<playlists:struct<items:array<struct<id:string,name:string,"
    "owner:struct<id:string>>>>>"
)
USER_PLAYLISTS = "struct<items:array<struct<id:string,name:string,owner:struct<id:string>>>>"
PLAYLIST_TRACKS = "struct<items:array<struct<track:struct<id:string,album:struct<id:string>>>>>"

# The 38 genre-profile feature columns, in table order.
GENRE_FEATURES = (
    "analysis_sample_rate", "artist_familiarity", "artist_hotttnesss", "artist_latitude",
    "artist_longitude", "artist_terms", "artist_terms_freq", "artist_terms_weight",
    "bars_confidence", "bars_start", "beats_confidence", "beats_start", "danceability",
    "duration", "end_of_fade_in", "energy", "key", "key_confidence", "loudness", "mode",
    "mode_confidence", "sections_confidence", "sections_start", "segments_confidence",
    "segments_loudness_max", "segments_loudness_max_time", "segments_loudness_start",
    "segments_pitches", "segments_start", "segments_timbre", "song_hotttnesss",
    "start_of_fade_out", "tatums_confidence", "tatums_start", "tempo", "time_signature",
    "time_signature_confidence", "year",
)

# The six regression inputs of the duration model, in vector order.
DURATION_INPUTS = ("acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness")
