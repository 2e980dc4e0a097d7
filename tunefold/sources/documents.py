"""Parsing of landed JSON payloads with declared schemas.

Two notions of a good payload matter downstream and are kept apart:

* *is JSON*: the text parses as JSON of any shape (``null`` included);
* *has the expected shape*: e.g. an object whose ``albums`` member is an array.

The fast path is ``from_json`` with a declared schema.  ``from_json`` marks a record
corrupt both for text that is not JSON and for JSON whose values do not fit the schema,
so only for such flagged rows is the payload parsed a second time, as a VARIANT, which
separates the two cases exactly.  Clean documents are therefore parsed once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.functions import schemas
from tunefold.functions.columns import non_empty

# Strict JSON: no single quotes, no NaN/Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
_CORRUPT = "_corrupt_record"


def _value(payload: Column) -> Column:
    """The payload as a VARIANT, or null when it is not exactly one JSON value.

    The parser stops after the first value of a text, so what follows one would go
    unnoticed; in an array with an end mark, the mark is then missing.
    """
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"end"]'))), "$", "array<variant>")
    whole = F.filter(F.array(parsed), lambda e: (F.size(e) == 2) & (F.try_variant_get(F.get(e, 1), "$", "string") == "end"))
    return F.get(F.get(whole, 0), 0)


def _fast(payload: Column, ddl: str) -> tuple[Column, Column]:
    """The payload parsed as ``ddl``, and whether that was possible and nothing follows it.

    The payload is parsed as a member of an object whose last member marks the end.
    """
    options = dict(JSON_OPTIONS, columnNameOfCorruptRecord=_CORRUPT)
    parsed = F.from_json(F.concat(F.lit('{"d":'), payload, F.lit(',"e":1}')), f"struct<d:{ddl},e:int,{_CORRUPT}:string>", options)
    return parsed["d"], parsed[_CORRUPT].isNull() & F.coalesce(parsed["e"] == 1, F.lit(False))


def is_json(payload: Column | str = "payload") -> Column:
    """True when the payload is one JSON value of any shape, null included, and nothing else."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return _value(payload).isNotNull()


def parse_member(payload: Column | str, member: str, member_type: str) -> Column:
    """Typed value of a top-level member, or null unless the payload is a JSON object
    whose member has the declared container type.

    ``member_type`` is a DDL type such as ``array<struct<...>>``.  A field whose value
    has another type becomes null without losing the rest of the document.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    fast, whole = _fast(payload, f"struct<{member}:{member_type}>")
    slow = F.try_variant_get(_value(payload), f"$.{member}", member_type)
    return F.when(whole, fast.getField(member)).otherwise(slow)


def parse_document(payload: Column | str, ddl: str) -> Column:
    """A whole JSON object parsed into ``ddl`` (a struct type), with the same fallback as
    :func:`parse_member`.  Missing paths come back null."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    fast, whole = _fast(payload, ddl)
    slow = F.try_variant_get(_value(payload), "$", ddl)
    return F.when(whole, fast).otherwise(slow)


# ---------------------------------------------------------------- album documents

def _album_type(album_fields: Iterable[str] | None, track_fields: Iterable[str] | None) -> str:
    """Album struct type restricted to the fields a query needs.

    Parsing converts only declared fields, so a query that needs markets does not pay
    for track lists.  ``None`` keeps every field.
    """
    if album_fields is None and track_fields is None:
        return schemas.ALBUM
    album = {"id": "string", "href": "string", "label": "string", "popularity": "bigint",
             "release_date": "string", "name": "string", "uri": "string",
             "genres": "array<string>", "available_markets": "array<string>",
             "images": f"array<{schemas.IMAGE}>", "artists": f"array<{schemas.ARTIST_CREDIT}>"}
    track = {"id": "string", "name": "string", "disc_number": "bigint", "duration_ms": "bigint",
             "explicit": "boolean", "href": "string", "preview_url": "string",
             "track_number": "bigint", "uri": "string", "available_markets": "array<string>",
             "artists": f"array<{schemas.ARTIST_CREDIT}>"}
    keep = ["id"] + [f for f in (album_fields or ()) if f != "id"]
    parts = [f"{f}:{album[f]}" for f in keep]
    if track_fields is not None:
        tkeep = ["id"] + [f for f in track_fields if f != "id"]
        parts.append("tracks:struct<items:array<struct<" + ",".join(f"{f}:{track[f]}" for f in tkeep) + ">>>")
    return "struct<" + ",".join(parts) + ">"


def evaluate_once(df: DataFrame, keep: Iterable[str], **exprs: Column) -> DataFrame:
    """Select ``keep`` plus ``exprs``, evaluating each expression exactly once per row.

    Catalyst pushes filters below projections by substituting the projected expression,
    so a filter on a parsed column would parse the payload a second time (and before a
    repartition meant to spread the parsing).  Filters cannot move below a generator, so
    the expressions are produced by ``inline`` over a one-element array.
    """
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def album_documents(landed_albums: DataFrame, album_fields: Iterable[str] | None = None,
                    track_fields: Iterable[str] | None = None, valid_only: bool = True) -> DataFrame:
    """Album documents: ``(object_key, run_ts, albums)``; ``albums`` is null for a
    document that is not valid, and invalid documents are dropped unless ``valid_only``
    is false.

    A document is valid when its payload is a JSON object whose ``albums`` member is an
    array.  Repeated landings of one object_key are identical copies and are *not*
    removed here: every consumer either deduplicates narrow rows or takes a newest/
    distinct value, so the wide payload is never shuffled.
    """
    albums = parse_member("payload", "albums", f"array<{_album_type(album_fields, track_fields)}>")
    docs = evaluate_once(landed_albums, ["object_key", "run_ts"], albums=albums)
    return docs.where(F.col("albums").isNotNull()) if valid_only else docs


def album_entries(docs: DataFrame, named_only: bool = True) -> DataFrame:
    """One row per usable album element: ``(object_key, run_ts, position, album)``.

    Positions count null elements; null elements are dropped, and so are albums without an
    id unless ``named_only`` is false.
    """
    entries = docs.select("object_key", "run_ts", F.posexplode("albums").alias("position", "album"))
    return entries.where(F.col("album").isNotNull() & (non_empty(F.col("album.id")) if named_only else F.lit(True)))


def track_entries(entries: DataFrame) -> DataFrame:
    """One row per usable track of an album entry:
    ``(object_key, run_ts, album_position, album_id, track_position, track)``, plus any
    extra columns the entries carry (such as ``snapshot_date``)."""
    carried = [c for c in entries.columns if c not in ("object_key", "run_ts", "position", "album")]
    return (entries.select("object_key", "run_ts", *carried, F.col("position").alias("album_position"),
                           F.col("album.id").alias("album_id"),
                           F.posexplode(F.col("album.tracks.items")).alias("track_position", "track"))
            .where(F.col("track").isNotNull() & non_empty(F.col("track.id"))))


# ---------------------------------------------------------------- audio features

def feature_objects(landed_features: DataFrame) -> DataFrame:
    """Every feature object of the feature payloads:
    ``(object_key, track_id, run_ts, position, id, <twelve measures>)``.

    A payload holds one object (position 0) or an array of them; ``null``, scalars and
    text that is not JSON hold none, and array elements that are no object are skipped.
    Objects without an id are kept; consumers that key on the id drop them.
    """
    payload = F.col("payload")
    several = F.transform(F.try_variant_get(_value(payload), "$", "array<variant>"),
                          lambda e: F.try_variant_get(e, "$", schemas.FEATURE_OBJECT))
    parsed = F.when(payload.rlike(r"\A\s*\["), several).otherwise(F.array(parse_document(payload, schemas.FEATURE_OBJECT)))
    exploded = landed_features.select("object_key", "track_id", "run_ts",
                                      F.posexplode(parsed).alias("position", "f"))
    return (exploded.where(F.col("f").isNotNull())
            .select("object_key", "track_id", "run_ts", "position", F.col("f.id").alias("id"),
                    *[F.col(f"f.{n}").alias(n) for n in schemas.FEATURE_NAMES]))


# ---------------------------------------------------------------- artists and discovery

def artist_documents(landed_artists: DataFrame) -> DataFrame:
    """Valid artist documents: ``(object_key, run_ts, artists)``."""
    artists = parse_member("payload", "artists", f"array<{schemas.ARTIST_PROFILE}>")
    return evaluate_once(landed_artists, ["object_key", "run_ts"], artists=artists).where(
        F.col("artists").isNotNull())


def discovery_documents(landed_discovery: DataFrame, entity: str, ddl: str) -> DataFrame:
    """Documents of one discovery entity parsed into ``ddl``:
    ``(object_key, request_key, page_offset, run_ts, doc)``; the entity filter reaches the scan."""
    return evaluate_once(landed_discovery.where(F.col("entity") == entity),
                         ["object_key", "request_key", "page_offset", "run_ts"],
                         doc=parse_document("payload", ddl))
