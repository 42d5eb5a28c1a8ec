"""Command-line jobs.

    python -m quarry.cli word-count INPUT OUTPUT [--overwrite]
    python -m quarry.cli kmeans INPUT K ITERATIONS

INPUT is a Parquet table (``corpus_lines`` shape for word-count, ``named_points`` shape for
kmeans).  The session comes from ``spark-submit`` or is created locally.
"""

from __future__ import annotations

import sys

USAGE = """usage:
  python -m quarry.cli word-count INPUT OUTPUT [--overwrite]
  python -m quarry.cli kmeans INPUT K ITERATIONS"""


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] not in ("word-count", "kmeans"):
        print(USAGE, file=sys.stderr)
        return 2
    cmd, rest = args[0], args[1:]
    if cmd == "word-count" and len(rest) not in (2, 3):
        print(USAGE, file=sys.stderr)
        return 2
    if cmd == "kmeans" and (len(rest) != 3 or not rest[1].isdigit() or not rest[2].isdigit()):
        print(USAGE, file=sys.stderr)
        return 2

    from quarry.session import build_session
    spark = build_session()
    if cmd == "word-count":
        from quarry.plans.corpus import run_word_count
        mode = "overwrite" if "--overwrite" in rest[2:] else "errorifexists"
        out = run_word_count(spark, rest[0], rest[1], mode)
        print(f"wrote {out.count()} words to {rest[1]}")
        return 0
    from quarry.plans.points import cluster_summary
    summary = cluster_summary(spark, spark.read.parquet(rest[0]), int(rest[1]), int(rest[2]))
    rows = summary.orderBy("cluster").collect()
    for r in rows:
        print(f"center {r.cluster}: {list(r.center)} members={r.members}")
    if rows:
        print(f"cost: {rows[0].cost}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
