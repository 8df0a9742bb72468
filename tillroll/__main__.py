"""Command line: ``python -m tillroll QUERY EXPORTS_FOLDER [--show N] [--out PATH]``.

Runs one job over a folder of raw exports and prints its first rows, or writes the whole result
as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll import catalog
from tillroll.session import build_session


def available() -> list[str]:
    return sorted(
        name for name, fn in vars(catalog).items()
        if inspect.isfunction(fn) and fn.__module__ == catalog.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
        and name not in ("register_model_views", "output_root")
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("exports", help="folder holding receipts/users/brands/brand_parents Parquet files")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the full result as Parquet here instead of printing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(catalog, args.query)(spark, args.exports)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
