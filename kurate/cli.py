"""Command line: run one job over a tables folder and write its result.

    python -m kurate.cli annotations.annotation_stats /data/platform /data/out/stats
    python -m kurate.cli vectors.nearest_neighbours /data/platform /data/out/nn --param k=10

The job is named as ``<module>.<function>`` of ``kurate.plans``; ``--param``
passes keyword arguments (integers, floats and ``null`` are converted).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from kurate.session import configure


def _value(text: str):
    if text == "null":
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under kurate.plans")
    parser.add_argument("tables_dir")
    parser.add_argument("out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"kurate.plans.{module_name}"), func_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = configure(SparkSession.builder.appName(f"kurate {args.job}").getOrCreate())
    df = job(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    writer = df.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
