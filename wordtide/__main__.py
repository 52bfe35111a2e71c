"""Command line: run a query over a folder of tables, or start a streaming job.

    python -m wordtide query dashboard_tag_cloud_max /data/tables --show 50
    python -m wordtide query word_count /data/tables --output /data/out/word_count
    python -m wordtide count --input /topics/msg-in --changelog /topics/msg-out \\
        --checkpoint /ck/count --start latest --every "5 seconds"
    python -m wordtide bridge --changelog /topics/msg-out --index /idx/words \\
        --quarantine /idx/quarantine --checkpoint /ck/bridge --compact-every 100
    python -m wordtide ingest --events /landing/chat_events --bots /tables/bots.parquet \\
        --topic /topics/msg-in --checkpoint /ck/ingest
    python -m wordtide cloud "/idx/words*" /old/words --metric max --size 50
    python -m wordtide replay --index /idx/words --quarantine /idx/quarantine

Streaming jobs drain what is there and stop unless ``--every`` gives a
processing-time trigger, in which case they run until stopped.

With ``--kafka host:port`` the topics of ``count``, ``bridge`` and ``ingest`` are names
of Kafka topics instead of folders.  ``count --recount`` starts a new checkpoint from a
recount of the topic, after the old one was lost.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from wordtide.operators.cloud import CLOUD_SIZE, METRICS, keyword_guard, tag_cloud, terms
from wordtide.plans import changelog, chat, index, streams, topic
from wordtide.session import build_session


def query_functions() -> dict:
    """Every ready-made query: public functions of (spark, tables_dir)."""
    found = {}
    for module in (chat, topic, changelog, index, streams):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name, None)
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def _position(text: str) -> str | datetime:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def _trigger(every: str | None) -> dict | None:
    return {"processingTime": every} if every else None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordtide", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a query over a folder of tables")
    q.add_argument("name", choices=sorted(query_functions()))
    q.add_argument("tables_dir")
    q.add_argument("--output", help="write the result here as Parquet")
    q.add_argument("--show", type=int, default=20, help="rows to print when not writing")

    c = sub.add_parser("count", help="count words of an input topic into a changelog topic")
    c.add_argument("--input", required=True)
    c.add_argument("--changelog", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--start", type=_position, default="latest",
                   help="earliest, latest or a UTC time such as 2026-03-16T08:00:00")
    c.add_argument("--recount", action="store_true", help="start from a recount of the whole topic")
    c.add_argument("--kafka", help="address of a Kafka broker")
    c.add_argument("--every")

    b = sub.add_parser("bridge", help="upsert a changelog topic into a word index")
    b.add_argument("--changelog", required=True)
    b.add_argument("--index", required=True)
    b.add_argument("--quarantine", required=True)
    b.add_argument("--checkpoint", required=True)
    b.add_argument("--compact-every", type=int)
    b.add_argument("--quoted-counts", action="store_true", help="accept counts written as strings")
    b.add_argument("--kafka", help="address of a Kafka broker")
    b.add_argument("--every")

    i = sub.add_parser("ingest", help="publish chat events to an input topic")
    i.add_argument("--events", required=True)
    i.add_argument("--bots", required=True)
    i.add_argument("--topic", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--kafka", help="address of a Kafka broker")
    i.add_argument("--every")

    r = sub.add_parser("replay", help="read quarantined records again and upsert those accepted now")
    r.add_argument("--index", required=True)
    r.add_argument("--quarantine", required=True)

    k = sub.add_parser("cloud", help="print the tag cloud of one or more stored word indices")
    k.add_argument("index", nargs="+", help="an index folder; * in its name stands for any characters")
    k.add_argument("--metric", choices=METRICS, default="max")
    k.add_argument("--size", type=int, default=CLOUD_SIZE)

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    if args.command == "query":
        df = query_functions()[args.name](spark, args.tables_dir)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return

    from wordtide.sources.catalog import scan_indices
    from wordtide.sources.store import IndexStore
    from wordtide.sources.tables import BOTS, CHAT_EVENTS, stream_parquet
    from wordtide.sources.topics import FileTopic, kafka_source
    from wordtide.streaming import counting, ingest
    from wordtide.streaming.bridge import quarantine_store, replay_quarantine, start_bridge

    if args.command == "cloud":
        docs = reduce(DataFrame.unionByName, (scan_indices(spark, path) for path in args.index))
        tag_cloud(terms(keyword_guard(docs), args.metric), args.size).show(args.size, truncate=False)
        return
    if args.command == "replay":
        found = replay_quarantine(spark, IndexStore(args.index), quarantine_store(args.quarantine))
        print(f"{found} records accepted")
        return

    trigger = _trigger(args.every)
    if args.command == "count":
        topic_in = None if args.kafka else FileTopic(args.input, "msg-in")
        if args.recount:
            if args.kafka:
                parser.error("--recount needs a topic that is a folder, such as an archive")
            query = counting.start_recounted(spark, topic_in, FileTopic(args.changelog, "msg-out"),
                                             args.checkpoint, trigger)
        elif args.kafka:
            query = counting.start_counting_to_kafka(
                spark, kafka_source(spark, args.kafka, args.input, args.start), args.kafka,
                args.changelog, args.checkpoint, trigger)
        else:
            query = counting.start_counting(
                spark, topic_in.stream(spark, args.start, args.checkpoint),
                FileTopic(args.changelog, "msg-out"), args.checkpoint, trigger)
    elif args.command == "bridge":
        records = (kafka_source(spark, args.kafka, args.changelog, "earliest") if args.kafka
                   else FileTopic(args.changelog, "msg-out").stream(spark))
        query = start_bridge(spark, records, IndexStore(args.index), quarantine_store(args.quarantine),
                             args.checkpoint, trigger, compact_every=args.compact_every,
                             quoted_counts=args.quoted_counts)
    else:
        bots = spark.read.schema(BOTS).parquet(args.bots)
        events = stream_parquet(spark, args.events, CHAT_EVENTS)
        query = (ingest.start_ingest_to_kafka(spark, events, bots, args.kafka, args.topic,
                                              args.checkpoint, trigger) if args.kafka
                 else ingest.start_ingest(spark, events, bots, FileTopic(args.topic, "msg-in"),
                                          args.checkpoint, trigger))
    query.awaitTermination()


if __name__ == "__main__":
    main()
