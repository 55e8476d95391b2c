"""The layer jobs from the command line, for ``spark-submit`` or ``python -m tierflow``.

    bronze SOURCE TARGET --columns TABLE   new CSV files under SOURCE into bronze
    silver SOURCE TARGET                   the order dates that bronze loads touched
    gold   SOURCE TARGET                   TARGET/sales and TARGET/customer from silver
    day    SOURCE LAKE   --columns TABLE   all of them in order, under LAKE

TABLE is a Parquet table with the export's ``column_name``, ``data_type`` and ``position``.
A job that fails ends with an error, so a scheduler can stop the jobs after it. Started
again, each job takes up where it stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierflow.plans.customer_state import CustomerTable
from tierflow.plans.daily import land_files, refresh_gold_sales, refresh_silver, run_day
from tierflow.plans.layers import LayerPaths
from tierflow.session import RECOMMENDED_CONF
from tierflow.sources.tables import column_types


def run(spark: SparkSession, arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["bronze", "silver", "gold", "day"])
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument("--columns", help="table with the declared columns of the export")
    args = parser.parse_args(arguments)
    if args.job in ("bronze", "day"):
        if not args.columns:
            parser.error(f"{args.job} needs --columns")
        layout = column_types(spark.read.parquet(args.columns))
        if args.job == "bronze":
            land_files(spark, args.source, args.target, layout)
        else:
            run_day(spark, args.source, LayerPaths(args.target), layout)
    elif args.job == "silver":
        refresh_silver(spark, args.source, args.target)
    else:
        refresh_gold_sales(spark, args.source, f"{args.target}/sales")
        CustomerTable(spark, f"{args.target}/customer").refresh(args.source)


if __name__ == "__main__":
    run(SparkSession.builder.appName("tierflow").config(map=RECOMMENDED_CONF).getOrCreate())
