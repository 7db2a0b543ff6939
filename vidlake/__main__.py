"""Command-line entry for the file jobs, for spark-submit or ``python -m vidlake``.

Examples::

    spark-submit --py-files vidlake.zip -m vidlake clean-statistics SRC DST
    python -m vidlake daily-snapshot CLEANED CATEGORIES DST --date 2024-02-01
"""

from __future__ import annotations

import argparse

from vidlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vidlake")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("clean-statistics", help="statistics CSV files to cleaned Parquet by region")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("--regions", nargs="*", default=None)

    p = sub.add_parser("categories-to-parquet", help="category documents to the category table")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("--files", type=int, default=1)

    p = sub.add_parser("categories-to-jsonl", help="category documents to JSON Lines items")
    p.add_argument("source")
    p.add_argument("target")

    p = sub.add_parser("daily-snapshot", help="cleaned statistics joined to categories for one day")
    p.add_argument("statistics")
    p.add_argument("categories")
    p.add_argument("target")
    p.add_argument("--date", default=None, help="process date, default today in UTC")

    p = sub.add_parser("land-statistics", help="land <CC>videos*.csv files under region=<cc>")
    p.add_argument("drop")
    p.add_argument("target")

    p = sub.add_parser("land-category-json", help="land the *.json files of a drop tree")
    p.add_argument("drop")
    p.add_argument("target")

    p = sub.add_parser("register-tables", help="register published folders as named tables")
    p.add_argument("pairs", nargs="+", help="name=path, e.g. raw_statistics_cleaned=s3a://.../cleaned")

    p = sub.add_parser("clean-incremental", help="clean statistics files not seen before and append them")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("checkpoint")
    p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")

    p = sub.add_parser("convert-on-arrival", help="flatten category landings as they arrive")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("checkpoint")
    p.add_argument("--mode", default="append", choices=["append", "overwrite"])
    p.add_argument("--max-files", type=int, default=None, help="landing files per micro-batch")

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.job == "clean-statistics":
        from vidlake.plans.statistics import clean_statistics
        clean_statistics(spark, args.source, args.target, args.regions)
    elif args.job == "categories-to-parquet":
        from vidlake.plans.categories import categories_to_parquet
        categories_to_parquet(spark, args.source, args.target, args.files)
    elif args.job == "categories-to-jsonl":
        from vidlake.plans.categories import categories_to_jsonl
        categories_to_jsonl(spark, args.source, args.target)
    elif args.job == "daily-snapshot":
        from vidlake.plans.snapshot import daily_snapshot
        daily_snapshot(spark, args.statistics, args.categories, args.target, args.date)
    elif args.job == "land-statistics":
        from vidlake.plans.landing import land_statistics_by_region
        land_statistics_by_region(spark, args.drop, args.target)
    elif args.job == "land-category-json":
        from vidlake.plans.landing import land_category_json
        land_category_json(spark, args.drop, args.target)
    elif args.job == "register-tables":
        from vidlake.plans.catalog import register_tables
        register_tables(spark, dict(pair.split("=", 1) for pair in args.pairs)).show(truncate=False)
    elif args.job == "clean-incremental":
        from vidlake.streaming.landing import clean_statistics_incremental
        clean_statistics_incremental(spark, args.source, args.target, args.checkpoint, max_files=args.max_files)
    elif args.job == "convert-on-arrival":
        from vidlake.streaming.landing import convert_on_arrival
        convert_on_arrival(spark, args.source, args.target, args.checkpoint, args.mode, max_files=args.max_files)


if __name__ == "__main__":
    main()
