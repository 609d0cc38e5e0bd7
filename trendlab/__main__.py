"""Command line: ``python -m trendlab <job> ...``.

    trend-stream TOPICS --bootstrap HOST:PORT --lexicon PATH --output PATH --checkpoint PATH
                        [--earliest] [--watermark "60 seconds"] [--max-offsets N]
    trend-batch  --tables DIR --output PATH [--topics LIST] [--reset-output]
    ingest       --feed PATH --output PATH (--keywords LIST | --keywords-table PATH)
    ingest-stream  --feed DIR --output PATH --checkpoint PATH (--keywords LIST | --keywords-table PATH)
                   [--bootstrap HOST:PORT --topic NAME]
    results      --table PATH [--from TIME] [--to TIME] [--country NAME] [--top N]

``ingest-stream`` publishes the posts of new files in the feed folder until it
is stopped, and goes on from its checkpoint when started again. ``results``
prints the best stored trend rows; times are ISO dates in UTC, with or without
a time of day.

The session comes from the environment (``spark-submit`` settings); Spark's
web UI stays off unless ``--ui`` is given before the job name.
"""

from __future__ import annotations

import argparse
import datetime as dt


#: Where the streaming job looks if neither an option nor the session's spark.trendlab.* setting says so.
DEFAULTS = {"bootstrap": "localhost:9092", "lexicon": "sentiment_lexicon.parquet", "output": "trends", "checkpoint": "trends-checkpoint"}


def epoch_seconds(time: str) -> int:
    """Seconds since 1970 of an ISO date or time; UTC unless it names another zone."""
    moment = dt.datetime.fromisoformat(time)
    return int((moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)).timestamp())


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="trendlab")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("trend-stream", help="streaming trend job from Kafka")
    s.add_argument("topics", help="comma-separated topic list")
    for name in ("bootstrap", "lexicon", "output", "checkpoint"):
        s.add_argument(f"--{name}", default=None, help=f"default: the session's setting spark.trendlab.{name}, or {DEFAULTS[name]}")
    s.add_argument("--reset-output", action="store_true", help="empty the results table first")
    s.add_argument("--earliest", action="store_true", help="start at the earliest offsets")
    s.add_argument("--watermark", default="60 seconds")
    s.add_argument("--max-offsets", type=int, default=None, help="cap of records per trigger")

    b = sub.add_parser("trend-batch", help="batch trend job over a folder of tables")
    b.add_argument("--tables", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--topics", default=None)
    b.add_argument("--reset-output", action="store_true")

    i = sub.add_parser("ingest", help="publish qualifying feed posts")
    i.add_argument("--feed", required=True)
    i.add_argument("--output", required=True)
    i.add_argument("--keywords", default=None)
    i.add_argument("--keywords-table", default=None)

    f = sub.add_parser("ingest-stream", help="publish qualifying posts of a growing feed folder")
    for name in ("feed", "output", "checkpoint"):
        f.add_argument(f"--{name}", required=True)
    for name in ("keywords", "keywords-table", "bootstrap", "topic"):
        f.add_argument(f"--{name}", default=None)

    r = sub.add_parser("results", help="print stored trend rows, best first")
    r.add_argument("--table", required=True)
    r.add_argument("--from", dest="since", type=epoch_seconds, default=None)
    r.add_argument("--to", dest="until", type=epoch_seconds, default=None)
    r.add_argument("--country", default=None)
    r.add_argument("--top", type=int, default=10)

    p.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = p.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.appName(f"trendlab-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    if args.job == "trend-stream":
        from trendlab.operators.sentiment import Lexicon
        from trendlab.sources.tables import read_sentiment_lexicon
        from trendlab.streaming import jobs
        from trendlab.streaming.sources import topic_stream

        for name in ("bootstrap", "lexicon", "output", "checkpoint"):
            if getattr(args, name) is None:
                setattr(args, name, spark.conf.get(f"spark.trendlab.{name}", DEFAULTS[name]))
        raw = topic_stream(
            spark,
            args.bootstrap,
            args.topics,
            "earliest" if args.earliest else "latest",
            args.max_offsets,
        )
        lexicon = Lexicon(read_sentiment_lexicon(spark, args.lexicon))
        q = jobs.run_trend_stream(spark, raw, lexicon, args.output, args.checkpoint, watermark=args.watermark, reset_output=args.reset_output)
        q.awaitTermination()
    elif args.job == "trend-batch":
        from trendlab.plans import trend_job
        from trendlab.sources.tables import table_path

        trend_job.run_trend_job(
            spark,
            table_path(args.tables, "topic_messages"),
            table_path(args.tables, "sentiment_lexicon"),
            args.output,
            topics=args.topics,
            reset_output=args.reset_output,
        )
    elif args.job == "results":
        from trendlab.operators import serve
        from trendlab.plans.results import read_results

        rows = read_results(spark, args.table, args.since, args.until)
        if args.country:
            rows = serve.country_trends(rows, args.country)
        serve.top_trends(rows, args.top).show(args.top, truncate=False)
    elif args.job == "ingest-stream":
        from functools import partial

        from trendlab.operators.ingest import write_to_topic
        from trendlab.sources.tables import read_track_keywords
        from trendlab.streaming import jobs
        from trendlab.streaming.sources import feed_file_stream

        keywords = args.keywords if args.keywords is not None else read_track_keywords(spark, args.keywords_table)
        send = partial(write_to_topic, bootstrap_servers=args.bootstrap, topic=args.topic) if args.topic else None
        jobs.run_ingest_stream(feed_file_stream(spark, args.feed), keywords, args.output, args.checkpoint, send=send).awaitTermination()
    else:
        from trendlab.plans.ingest_job import run_ingest_job

        report = run_ingest_job(
            spark, args.feed, args.output, keywords=args.keywords, keywords_path=args.keywords_table
        )
        print(f"messages sent: {report.messages_sent}")
        report.send_rate.orderBy("hour_start").show(truncate=False)


if __name__ == "__main__":
    main()
