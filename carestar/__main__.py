"""Run one job from the command line.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt carestar/__main__.py \
        readmission_rate_oltp s3://lake/hospital/raw --output s3://lake/reports/readmissions

or ``python -m carestar JOB SOURCE_DIR`` to print the first rows.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from carestar import jobs
from carestar.session import apply_recommended_conf

JOBS = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
}


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="carestar", description="Run one carestar job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder with one Parquet dataset per source table")
    parser.add_argument("--output", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"carestar-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
