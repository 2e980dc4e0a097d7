"""Song summaries from audio-analysis documents, in the measures of the labelled genre profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunefold.sources.documents import evaluate_once, parse_document

#: Members of a document's track object that are taken over.
TRACK_MEASURES = ("analysis_sample_rate", "duration", "end_of_fade_in", "key", "key_confidence", "loudness", "mode", "mode_confidence",
                  "start_of_fade_out", "tempo", "time_signature", "time_signature_confidence")
#: Lists and the fields whose means are taken; pitches and timbre are lists themselves.
LIST_MEASURES = {"bars": ("confidence", "start"), "beats": ("confidence", "start"), "sections": ("confidence", "start"),
                 "segments": ("confidence", "loudness_max", "loudness_max_time", "loudness_start", "pitches", "start", "timbre"),
                 "tatums": ("confidence", "start")}
VECTORS = ("pitches", "timbre")


def _ddl() -> str:
    lists = [f"{name}:array<struct<" + ",".join(f"{f}:{'array<double>' if f in VECTORS else 'double'}" for f in fields) + ">>"
             for name, fields in LIST_MEASURES.items()]
    return f"struct<track:struct<{','.join(f'{m}:double' for m in TRACK_MEASURES)}>,{','.join(lists)}>"


def _mean(values: Column) -> Column:
    """Mean of an array's values that are not null, or null without any."""
    known = F.filter(values, lambda value: value.isNotNull())
    return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, value: total + value), F.size(known))


def song_profiles(landed_analysis: DataFrame) -> DataFrame:
    """One row per track: the measures of its newest readable analysis.

    Lists are averaged where they are parsed, and only the measures are grouped by track.
    """
    docs = evaluate_once(landed_analysis, ["track_id", "run_ts", "object_key"], doc=parse_document("payload", _ddl()))
    measures = {name: F.col(f"doc.track.{name}") for name in TRACK_MEASURES}
    for name, fields in LIST_MEASURES.items():
        for field in fields:
            values = F.col(f"doc.{name}.{field}")
            measures[f"{name}_{field}"] = _mean(F.flatten(F.filter(values, lambda v: v.isNotNull())) if field in VECTORS else values)
    columns = sorted(measures)
    newest = (docs.where("doc is not null").select("track_id", "run_ts", "object_key", F.struct(*[measures[c].alias(c) for c in columns]).alias("song"))
              .groupBy("track_id").agg(F.max(F.struct("run_ts", "object_key", "song")).alias("newest")))
    return newest.select("track_id", *[F.col(f"newest.song.{c}").alias(c) for c in columns])
