"""Command-line entry point: ``python -m tunefold <job> --tables <folder> --out <folder> ...``.

Jobs write under ``--out``; ``show`` prints a few rows of a catalog query instead.
"""

from __future__ import annotations

import argparse
import datetime as dt

JOBS = ("structure-day", "structure-incremental", "report-top-markets", "report-top-albums",
        "merge-album-state", "merge-feature-state", "train-duration", "classify-genres",
        "land", "collect", "show")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunefold", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder holding the landed tables")
    parser.add_argument("--out", help="output folder of the job")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="UTC run day (structure-day)")
    parser.add_argument("--store", help="landing store to read the day from (structure-day), instead of --tables")
    parser.add_argument("--stamp", help="yyyyMMddHHmm stamp for reports and models")
    parser.add_argument("--query", default="top_markets", help="catalog query to print (show)")
    parser.add_argument("--master", default=None, help="Spark master; default: from the environment")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tunefold-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()

    from tunefold.plans import collect, duration, genres, landing, report_jobs, state, structure
    from tunefold.streaming import jobs as streaming
    from tunefold.streaming.sources import table_glob

    root, out = args.tables, args.out
    if args.job != "show" and not out:
        parser.error("--out is required for this job")
    stamp = args.stamp or report_jobs.report_stamp(spark, root)
    if args.job == "structure-day" and args.store:
        if not args.day:
            parser.error("--day is required with --store")
        result = structure.structure_store_day_job(spark, args.store, out, args.day)
    elif args.job == "structure-day":
        result = structure.structure_day_job(spark, root, out, args.day or structure.newest_run_day(spark, root))
    elif args.job == "structure-incremental":
        result = streaming.structure_incremental(spark, table_glob(root, "landed_albums"),
                                                 table_glob(root, "landed_features"), out, f"{out}/checkpoint")
    elif args.job in ("report-top-markets", "report-top-albums"):
        report_jobs.write_all_snapshots(spark, root, f"{out}/snapshots")
        name, sql, schema = (("top_10_markets", report_jobs.TOP_MARKETS_REPORT, "market string, release_count bigint")
                             if args.job == "report-top-markets" else
                             ("top_albums", report_jobs.TOP_ALBUMS_REPORT,
                              "album_name string, popularity bigint, artist_name string"))
        result = report_jobs.run_report(spark, f"{out}/snapshots", out, name, sql, schema, stamp)
    elif args.job == "merge-album-state":
        result = state.merge_album_state_job(spark, root, out)
    elif args.job == "merge-feature-state":
        result = state.merge_audio_feature_state_job(spark, root, out)
    elif args.job == "train-duration":
        result = duration.train_duration_model_job(spark, root, out, stamp)
    elif args.job == "classify-genres":
        result = genres.classify_genres_job(spark, root, out)
    elif args.job == "land":
        result = landing.land_raw_documents_job(spark, root, out)
    elif args.job == "collect":
        result = collect.expand_catalog_job(spark, root, out)
    else:
        from tunefold.plans import analytics, catalog, discovery, quality
        for module in (catalog, discovery, quality, analytics, genres, duration, structure):
            if hasattr(module, args.query):
                result = getattr(module, args.query)(spark, root)
                break
        else:
            parser.error(f"unknown query {args.query}")
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
