"""Run one job over a folder of input tables, or over text files, and show or save its result.

    python -m loglens list
    python -m loglens keyword_counts /data/tables --show 20
    python -m loglens pagerank /data/tables --out /data/results/pagerank
    python -m loglens hot_keywords_report --text search_log=/logs/2026 --set k=50 --set table=/data/key_word
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from loglens.plans import countfiles, graph, messages, searchlog, streams, text, timelog
from loglens.session import build_session, new_work_dir, scale_conf
from loglens.sources.lines import read_lines
from loglens.sources.sinks import folder_bytes
from loglens.sources.tables import table_path

MODULES = (searchlog, timelog, countfiles, text, graph, messages, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def import_text(spark: SparkSession, sources: list[str]) -> str:
    """Read ``table=path`` text files into a new tables folder, which any job can then read."""
    folder = new_work_dir(spark, "imported")
    for source in sources:
        name, _, path = source.partition("=")
        lines = read_lines(spark, path)
        lines.withColumnRenamed("byte_offset", "line_no" if name == "text_lines" else "byte_offset").write.parquet(table_path(folder, name))
    return folder


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description="Run a loglens job over a folder of Parquet tables or over text files.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--text", action="append", default=[], metavar="TABLE=PATH", help="read a table of lines from text files instead")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set an option of the job, such as k, table, brokers or topic")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20, help="rows to print (bounded)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in registry or not (args.tables_dir or args.text):
        parser.error(f"unknown job {args.job!r}, or neither tables_dir nor --text; try 'list'")
    options = {name: int(value) if value.isdigit() else value for name, _, value in (o.partition("=") for o in args.set)}
    unknown = options.keys() - set(inspect.signature(registry[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    spark = build_session(args.master, app_name=f"loglens-{args.job}")
    tables_dir = import_text(spark, args.text) if args.text else args.tables_dir
    for key, value in scale_conf(folder_bytes(spark, tables_dir), spark.sparkContext.defaultParallelism).items():
        spark.conf.set(key, value)
    result = registry[args.job](spark, tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
