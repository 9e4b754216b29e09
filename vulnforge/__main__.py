"""Command line: run an update pass, a stream or one job.

    python -m vulnforge pass   --tables DIR --out ROOT [--kinds yearly,modified,dictionary] [--strict]
    python -m vulnforge stream --landing GLOB --tables DIR --out ROOT [--once]
    python -m vulnforge job NAME --tables DIR --out PATH

Set ``spark.checkpoint.dir`` (for example with ``spark-submit --conf``) to a
folder the cluster shares.
"""

from __future__ import annotations

import argparse

from vulnforge import jobs
from vulnforge.plans.refresh import refresh_pass, select_kinds
from vulnforge.session import build_session
from vulnforge.sources.tables import load_table
from vulnforge.streaming.ingest import start_ingest_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vulnforge")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pass", help="one whole update pass")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--kinds", default="yearly,modified,dictionary", help="feed kinds to apply")
    p.add_argument("--strict", action="store_true", help="abort on any rejected item")
    s = sub.add_parser("stream", help="apply CVE feed files as they land")
    s.add_argument("--landing", required=True)
    s.add_argument("--tables", required=True, help="holds stored_cves and feed_snapshots")
    s.add_argument("--out", required=True)
    s.add_argument("--once", action="store_true", help="apply what has landed, then stop")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "pass":
        inputs = select_kinds(jobs.pass_inputs(spark, args.tables), args.kinds.split(","))
        refresh_pass(spark, inputs, args.out, strict=args.strict).show(truncate=False)
    elif args.command == "stream":
        items = load_table(spark, args.tables, "cve_feed_items")
        q = start_ingest_stream(spark, args.landing, args.out, load_table(spark, args.tables, "stored_cves"),
                                items.schema, snapshots=load_table(spark, args.tables, "feed_snapshots"), once=args.once)
        q.awaitTermination()
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
