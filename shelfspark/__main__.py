"""Command line for the scheduled jobs: ``python -m shelfspark JOB --source DIR --store DIR``.

Run it with ``spark-submit`` on a cluster (the session picks up the cluster's settings) or
directly for a local run. Each job publishes its tables into ``--store`` as one new version.
"""

from __future__ import annotations

import argparse
import sys

from shelfspark.plans import incremental, jobs, nightly
from shelfspark.session import build_session
from shelfspark.streaming import shelf_stream

BATCH_JOBS = {
    "nightly-reports": nightly.nightly_reports,
    "shelf-state": jobs.publish_shelf_state,
    "compact-shelf-changes": jobs.publish_compacted_log,
    "user-stats": jobs.publish_user_stats,
    "upsert-completions": jobs.publish_upserted_completions,
    "refresh-completions": jobs.publish_refreshed_completions,
    "reject-shelf-rows": jobs.quarantine_shelf_rows,
    "reject-purchase-lines": jobs.quarantine_purchase_lines,
    "reject-votes": jobs.quarantine_votes,
    "validate-references": jobs.publish_reference_report,
}

STREAM_JOBS = {
    "stream-shelf-state": shelf_stream.SHELF_STATE_JOB,
    "stream-read-counts": shelf_stream.READ_COUNTS_JOB,
    "stream-challenge-progress": shelf_stream.PROGRESS_JOB,
    "stream-completions": shelf_stream.COMPLETIONS_JOB,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*BATCH_JOBS, *STREAM_JOBS, "refresh-user-stats", "add-read-books"]))
    parser.add_argument("--source", required=True, help="folder of the raw tables")
    parser.add_argument("--store", required=True, help="folder the job publishes into")
    parser.add_argument("--checkpoint", help="stream checkpoint folder (streaming jobs)")
    parser.add_argument("--cutoff", help="timestamp splitting stored from new rows (incremental jobs)")
    parser.add_argument("--every", help="trigger interval such as '1 minute'; without it a stream "
                                        "processes what is there and stops")
    parser.add_argument("--master", help="Spark master for a local run")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"shelfspark {args.job}")
    if args.job in STREAM_JOBS:
        if not args.checkpoint:
            parser.error("streaming jobs need --checkpoint")
        _, query = STREAM_JOBS[args.job].run(spark, args.source, args.store, args.checkpoint,
                                             available_now=args.every is None, processing_time=args.every)
        query.awaitTermination()
        return 0
    if args.job == "refresh-user-stats":
        out = incremental.refresh_user_stats(spark, args.source, cutoff=args.cutoff, store=args.store)
    elif args.job == "add-read-books":
        out = incremental.add_read_books(spark, args.source, cutoff=args.cutoff, store=args.store)
    else:
        out = BATCH_JOBS[args.job](spark, args.source, store=args.store)
    if args.job == "nightly-reports":
        out.show(truncate=False)
    else:
        print(f"{args.job}: {out.count()} rows published to {args.store}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
