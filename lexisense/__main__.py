"""Command line: run one job over a folder of tables and write its result.

    spark-submit --conf spark.checkpoint.dir=<shared folder> -m lexisense \\
        run predict_sentiment --data <folder of tables> --out <result path>

    python -m lexisense list

The result is written as Parquet (``--format`` for csv or json); ``--mode``
is passed to the writer (default: fail if the output exists). ``--set`` gives a
job's own parameters, as JSON or plain text: ``--set k=5 --set 'job_ids=["A1"]'``.

``store`` runs a job that keeps its own tables, whose paths are parameters too:

    python -m lexisense store store_verdicts --data <folder> --set results_path=<path>
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from lexisense.plans import (approx, comments, exports, jobs, learned, lexicon, messages,
                             release, reviews, scoring, service, storage, trends, upkeep)
from lexisense.session import build_session
from lexisense.streaming import jobs as streaming
from lexisense.streaming import topics

# Every job that takes (spark, data_dir) and returns a DataFrame, by name.
JOBS = {
    fn.__name__: fn for fn in (
        upkeep.delete_jobs, upkeep.refresh_verdicts,
        lexicon.train_lexicon, lexicon.tokenize_texts, lexicon.word_document_frequency,
        lexicon.top_polar_words, lexicon.stringify_scores,
        lexicon.lexicon_holdout_accuracy,
        scoring.job_word_counts, scoring.predict_sentiment, scoring.match_lexicon,
        scoring.score_each_message, scoring.unknown_word_rate, scoring.top_words_per_job,
        scoring.subreddit_sentiment, scoring.daily_sentiment, scoring.verdict_drivers,
        reviews.parse_reviews_tolerant, reviews.load_reviews, reviews.load_review_files,
        reviews.review_rejects,
        reviews.train_lexicon_from_reviews, reviews.dedupe_reviews, reviews.preview_reviews,
        reviews.sample_reviews_by_rating, reviews.review_rating_agreement,
        reviews.review_product_sentiment, reviews.lexicon_diff,
        jobs.register_jobs, jobs.rejected_requests, jobs.list_jobs, jobs.job_details,
        jobs.current_job_status, jobs.upsert_job_results, jobs.results_history,
        jobs.status_transitions, jobs.stale_jobs,
        comments.filter_comments, comments.search_threads, comments.paginate_threads,
        comments.thread_comments, comments.collect_until_quota, comments.collect_until_quota_loop,
        comments.job_progress, comments.failed_job_report, comments.collect_job_messages,
        comments.flatten_comment_tree, comments.order_comments_top, comments.dedupe_comments,
        comments.thread_engagement, comments.comment_tree_roots, comments.reply_subtree_sizes,
        messages.duplicate_messages, messages.dedupe_messages, messages.job_message_stats,
        exports.text_field_filter, exports.csv_to_table,
        approx.approx_distinct_words_per_job, approx.approx_top_words,
        approx.approx_score_quantiles, approx.approx_distinct_authors,
        learned.learned_sentiment_classifier, learned.learned_job_verdicts,
        trends.topic_trends, trends.sentiment_rollup, trends.balanced_verdicts,
        trends.job_themes,
        learned.job_verdict_comparison, jobs.job_timeline, comments.author_influence,
        lexicon.word_collocations, release.release_lexicon, service.run_jobs,
        streaming.stream_score_messages, streaming.stream_job_status,
        streaming.stream_ingest_comments, streaming.stream_hourly_sentiment,
        streaming.stream_load_reviews, streaming.stream_register_jobs,
        streaming.stream_train_lexicon, streaming.stream_job_list, streaming.comment_sessions,
        topics.stream_follow_topics,
    )
}


# Jobs that keep their own tables, at the paths given as parameters.
STORING_JOBS = {
    fn.__name__: fn for fn in (
        storage.store_lexicon, storage.store_verdicts, storage.store_reviews, storage.store_review_files,
        storage.store_registered_jobs, storage.apply_status_updates, storage.store_clean_comments,
        storage.store_current_results, storage.store_deduped_messages, storage.export_scores,
        storage.export_field_filtered_lines, storage.export_csv_table, service.run_jobs_to_tables,
        upkeep.store_without_jobs, upkeep.store_refreshed_verdicts,
    )
}


def parameters(job, settings: list[str]) -> dict:
    """The ``name=value`` settings as arguments of ``job``; values are JSON or plain text."""
    known = list(inspect.signature(job).parameters)[2:]
    values = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in known:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it has: {', '.join(known) or 'none'}")
        try:
            values[name] = json.loads(text)
        except json.JSONDecodeError:
            values[name] = text
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lexisense", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding one Parquet table per name")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--mode", default="errorifexists",
                     choices=["errorifexists", "overwrite", "append", "ignore"])
    store = sub.add_parser("store", help="run a job that keeps its own tables")
    store.add_argument("job", choices=sorted(STORING_JOBS))
    store.add_argument("--data", required=True, help="folder holding one Parquet table per name")
    for command in (run, store):
        command.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                             help="a parameter of the job; can be repeated")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32} {doc}")
        return 0

    job = JOBS[args.job] if args.command == "run" else STORING_JOBS[args.job]
    values = parameters(job, args.settings)
    spark = build_session(f"lexisense {args.job}")
    result = job(spark, args.data, **values)
    if args.command == "store":
        return 0
    result.write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
