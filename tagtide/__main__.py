"""Command line: ``python -m tagtide <command> ...`` (run it with spark-submit on a cluster).

Commands:

* ``ingest``: batch ingest of a message folder into the three output tables;
* ``ingest-stream``: the same as a checkpointed stream;
* ``publish``: pack a readings table into messages;
* ``counts``: rows per output table and reason.
"""

from __future__ import annotations

import argparse
import sys

from tagtide.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    def tables(p):
        p.add_argument("--tag-entries", required=True, help="parquet table of tag_name, entry")
        p.add_argument("--schema-docs", required=True, help="parquet table of doc_name, body")
        p.add_argument("--tables", required=True, help="folder holding fact_main, error_cache, invalid_schema")
        p.add_argument("--database", help="also make the tables known by name in this database of the catalog")
        p.add_argument("--legacy-alarm", action="store_true", help="read the alarm from the legacy field name")

    p = sub.add_parser("ingest", help="batch ingest")
    p.add_argument("--messages", required=True, help="message folder or parquet file")
    p.add_argument("--run-id", help="name of the run's commit; repeat it to redo a failed run")
    p.add_argument("--reliable", action="store_true",
                   help="checkpoint the routed records to shared storage (very large backfills)")
    tables(p)

    p = sub.add_parser("ingest-stream", help="streaming ingest")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="message folder watched for new files")
    source.add_argument("--kafka", nargs="+", metavar="OPTION=VALUE",
                        help="options of Spark's Kafka source, such as kafka.bootstrap.servers=host:9092 subscribe=telemetry")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    p.add_argument("--trigger", default="30 seconds", help="processing-time trigger, or 'available-now'")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--refresh-dimension-every", type=int, help="re-read the tag dimension every N micro-batches")
    tables(p)

    p = sub.add_parser("publish", help="pack readings into messages")
    p.add_argument("--readings", required=True, help="parquet table of reading_id, envelope_id, tag_name, q, v, ts")
    target = p.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="message folder to append to")
    target.add_argument("--kafka", nargs="+", metavar="OPTION=VALUE",
                        help="options of Spark's Kafka sink, such as kafka.bootstrap.servers=host:9092 topic=telemetry")
    p.add_argument("--attributes", nargs="*", metavar="NAME=VALUE", default=[], help="attributes of every message")

    p = sub.add_parser("counts", help="rows per output table and reason")
    p.add_argument("--schema-docs", required=True)
    p.add_argument("--tables", required=True)
    return parser


def _pairs(texts: list[str]) -> dict[str, str]:
    """``name=value`` texts as a mapping; only the first ``=`` separates."""
    return dict(text.split("=", 1) for text in texts)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"tagtide-{args.command}")
    from tagtide.operators.dimension import DEFAULT_ALARM_KEY, LEGACY_ALARM_KEY
    from tagtide.operators.schema_docs import resolve_output_schemas
    from tagtide.plans import ingest, publish
    from tagtide.sources.messages import read_message_table

    if args.command == "ingest":
        run = ingest.run_ingest(
            spark, read_message_table(spark, args.messages), spark.read.parquet(args.tag_entries),
            spark.read.parquet(args.schema_docs), args.tables, run_id=args.run_id, reliable=args.reliable,
            alarm_key=LEGACY_ALARM_KEY if args.legacy_alarm else DEFAULT_ALARM_KEY)
        if args.database:
            run.targets.name_in(spark, args.database)
        print(f"committed {run.commit}")
    elif args.command == "ingest-stream":
        from tagtide.sources.kafka import read_kafka_messages
        from tagtide.streaming.ingest import start_ingest_stream
        now = args.trigger == "available-now"
        query, _ = start_ingest_stream(
            spark, read_kafka_messages(spark, _pairs(args.kafka)) if args.kafka else args.messages, lambda: spark.read.parquet(args.tag_entries), spark.read.parquet(args.schema_docs),
            args.tables, args.checkpoint, available_now=now, processing_time=None if now else args.trigger,
            max_files_per_trigger=args.max_files_per_trigger,
            alarm_key=LEGACY_ALARM_KEY if args.legacy_alarm else DEFAULT_ALARM_KEY,
            refresh_dimension_every=args.refresh_dimension_every, database=args.database)
        query.awaitTermination()
    elif args.command == "publish":
        readings, attributes = spark.read.parquet(args.readings), _pairs(args.attributes)
        if args.kafka:
            publish.send_readings(readings, _pairs(args.kafka), attributes)
        else:
            publish.publish_readings(readings, args.out, attributes)
    elif args.command == "counts":
        targets = ingest.IngestTargets.under(args.tables, resolve_output_schemas(spark.read.parquet(args.schema_docs)))
        ingest.count_rows_by_reason(spark, targets).orderBy("target_table", "reason").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
