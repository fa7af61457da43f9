"""Run the word count job from the command line.

    spark-submit lextally/__main__.py INPUT [INPUT ...] OUTPUT [options]

INPUT is a file, folder or glob (several form a bag); OUTPUT is a new
folder. The job's counters are printed as one JSON line. Options mirror
:func:`lextally.plans.job.run_word_count`.
"""

from __future__ import annotations

import argparse
import json
import sys


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="lextally", description="Exact word counts of text files.")
    p.add_argument("paths", nargs="+", help="input paths, then the output folder")
    p.add_argument("--recursive", action="store_true", help="read whole folder trees")
    p.add_argument("--line-sep", help="record delimiter instead of line ends")
    p.add_argument("--input-format", default="text", choices=["text", "key_value", "sequence"])
    p.add_argument("--key-sep", default="\t", help="key/value separator of key_value input")
    p.add_argument("--max-line-bytes", type=int, help="drop lines reaching this many bytes")
    p.add_argument("--map-only", action="store_true", help="write unsummed word<TAB>1 pairs")
    p.add_argument("--shards", type=int, default=1, help="number of output files")
    p.add_argument("--sep", default="\t", help="separator between word and count")
    p.add_argument("--compression", choices=["gzip", "bzip2", "deflate"])
    p.add_argument("--output-format", default="text", choices=["text", "sequence"])
    args = p.parse_args(argv)
    if len(args.paths) < 2:
        p.error("give at least one input path and the output folder")
    return args


def main(argv: list[str] | None = None) -> dict:
    from pyspark.sql import SparkSession

    from lextally.plans.job import run_word_count

    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("lextally word count").getOrCreate()
    metrics = run_word_count(
        spark,
        args.paths[:-1],
        args.paths[-1],
        input_format=args.input_format,
        recursive=args.recursive,
        line_sep=args.line_sep,
        key_sep=args.key_sep,
        max_line_bytes=args.max_line_bytes,
        aggregate=not args.map_only,
        shards=args.shards,
        sep=args.sep,
        compression=args.compression,
        output_format=args.output_format,
    )
    print(json.dumps(metrics))
    return metrics


if __name__ == "__main__":
    main()
