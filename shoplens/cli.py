"""Command-line runner: run any job over a data folder and keep its result.

    python -m shoplens list
    python -m shoplens run rating_summary --data /path/to/tables --out /path/to/results
    python -m shoplens audit --reviews reviews.csv --products products.csv --out /path/to/results

Reports that summarise the catalogue are saved as named JSON records (``task_1`` ... ``task_8``);
feature tables, cleaned tables and quarantine tables are saved as Parquet tables named after
the job, replacing any previous version whole. On a cluster, submit with spark-submit and leave
``--master`` unset.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from shoplens import jobs
from shoplens.plans import audit, features
from shoplens.session import build_session
from shoplens.sources import tables
from shoplens.sources.sinks import save_record, write_keyed_table, write_table

# Reports saved as named records.
RECORDS = {
    "rating_summary": "task_1",
    "category_sales_summary": "task_2",
    "also_viewed_summary": "task_3",
    "imputation_summary": "task_4",
    "title_synonyms": "task_5",
    "category_encoding_summary": "task_6",
    "rating_model_error": "task_7",
    "rating_model_tuning": "task_8",
}

# Tables saved keyed by a column (clustered by key so later lookups and joins read sorted runs).
KEYED_TABLES = {"product_scorecard": "asin", "product_master": "asin"}

# Tables saved next to a job's result: rows that it sets aside, or what leads back from the result to its input.
COMPANIONS = {"product_master": "product_conflicts", "clean_reviews": "rejected_reviews", "similar_titles": "title_word_sets",
              "distinct_reviewers_any_period": "daily_reviewer_summaries"}

# Saved under the name of the input table that other jobs read.
TABLE_NAMES = {"rating_features": "rating_train.parquet"}


def job_names() -> list[str]:
    """Every job taking (spark, data_dir)."""
    return [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")]


def run_job(spark, name: str, data_dir: str, out_dir: str | None, processed: str | None = None,
            probes: list[str] | None = None) -> str | None:
    """Run one job; save its result under ``out_dir`` when given. Returns the saved path.

    ``processed`` names a table that ``processed_products`` wrote, for the jobs that can start from
    it; ``probes`` are the words whose neighbours ``title_synonyms`` lists.
    """
    if name in ("title_synonyms", "category_encoding_summary"):
        titles = spark.read.parquet(processed) if processed else tables.products(spark, data_dir)
    if name == "title_synonyms":
        df = (features.synonym_record if out_dir else features.title_synonyms)(titles, probes)
    elif name == "category_encoding_summary":
        df = features.category_encoding_summary(titles)
    else:
        df = getattr(jobs, name)(spark, data_dir)
    if out_dir is None:
        df.show(20, truncate=False)
        return None
    if name in RECORDS:
        return save_record(df, out_dir, RECORDS[name])
    if name in COMPANIONS:
        run_job(spark, COMPANIONS[name], data_dir, out_dir)
    path = f"{out_dir.rstrip('/')}/{TABLE_NAMES.get(name, name)}"
    if name in KEYED_TABLES:
        return write_keyed_table(df, path, KEYED_TABLES[name])
    return write_table(df, path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="shuffle partitions (see shoplens.session.shuffle_partitions_for)")
    parser.add_argument("--max-partition-bytes", type=int, default=None,
                        help="largest file split read by one scan task")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one or more jobs")
    run.add_argument("names", nargs="+")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", default=None, help="folder for records and tables")
    run.add_argument("--processed", default=None,
                     help="written processed_products table, read by title_synonyms and category_encoding_summary")
    run.add_argument("--probes", nargs="+", default=None, help="words whose neighbours title_synonyms lists")
    aud = sub.add_parser("audit", help="audit the two CSV exports")
    aud.add_argument("--reviews", required=True)
    aud.add_argument("--products", required=True)
    aud.add_argument("--out", required=True)
    aud.add_argument("--multi-line", action="store_true",
                     help="quoted text holds line breaks; each file is then read by one task")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions,
                          max_partition_bytes=args.max_partition_bytes)
    if args.command == "run":
        unknown = [n for n in args.names if n not in job_names()]
        if unknown:
            parser.error(f"unknown jobs: {', '.join(unknown)}")
        for name in args.names:
            path = run_job(spark, name, args.data, args.out, args.processed, args.probes)
            if path:
                print(json.dumps({"job": name, "saved": path}))
    else:
        elapsed = audit.write_audit_document(spark, args.reviews, args.products, args.out,
                                             args.multi_line)
        print(json.dumps({"audit": f"{args.out.rstrip('/')}/audit", "elapsed_seconds": elapsed}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
