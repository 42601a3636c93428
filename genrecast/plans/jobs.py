"""Command-line jobs: prepare, train, tune, retrain, score, stream, answer, judge, grow.

    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py prepare --songs S --out PREPARED
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py train --prepared PREPARED --models MODELS
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py tune --prepared PREPARED --models MODELS
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py retrain --prepared PREPARED --models MODELS
        --requests R --feedback F --genres G
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py score --models MODELS --requests R --out DIR
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py score --models MODELS --table T --out DIR
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py stream --models MODELS --source FOLDER --out DIR
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py answer --models MODELS --source FOLDER --out DIR
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py judge --models MODELS --source FOLDER
        --feedback FOLDER --out DIR
    spark-submit --py-files genrecast.zip genrecast/plans/jobs.py grow --source FOLDER --out DIR

(``python -m genrecast.plans.jobs ...`` does the same with a local session.) Every
path is an argument; streaming progress lives under the stream's output folder. MODELS keeps
every ensemble under its own version; scoring jobs use the one promoted last, and running
streams go over to a new one by themselves.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from genrecast.operators import requests as req
from genrecast.operators.models import ModelParams
from genrecast.operators.scoring import add_genre, answers, response_text
from genrecast.plans.retraining import confirmed_songs, promote_better, retrain, tune
from genrecast.plans.training import PREPARED_SCHEMA, Ensemble, Prepared, Trained, log_vote_f1, model_store, prepare
from genrecast.sources.delimited import read_text_columns
from genrecast.sources.tables import read_genres, read_requests
from genrecast.streaming import scoring_stream
from genrecast.streaming.growing_model import start_growing
from genrecast.streaming.judgements import start_judging_answers

log = logging.getLogger("genrecast")


def run_prepare(spark: SparkSession, songs: str, out: str, fmt: str = "parquet") -> None:
    prepare(spark, songs, out, fmt)


def _prepared(spark: SparkSession, prepared_dir: str) -> Prepared:
    return Prepared(prepared_dir, spark.read.schema(PREPARED_SCHEMA).parquet(prepared_dir))


def run_train(spark: SparkSession, prepared_dir: str, models: str, params: ModelParams = ModelParams()) -> Ensemble:
    """Fits an ensemble and puts it into service."""
    store = model_store(spark, models)
    version = store.new_version()
    fitted = Trained(spark, _prepared(spark, prepared_dir), params, store.path(version))
    ens = fitted.ensemble()
    log.info("test rows left out for a genre unseen in train: %d", fitted.unseen_test_rows())
    log_vote_f1(ens.predict(fitted.test_vectors()))
    store.promote(version)
    return ens


def run_tune(spark: SparkSession, prepared_dir: str, models: str) -> None:
    """Chooses the regularisation anew and puts the ensemble with it into service if it is better."""
    store, prep = model_store(spark, models), _prepared(spark, prepared_dir)
    found = tune(prep, store.load(), store.path(store.new_version()))
    promote_better(store, found.ensemble, prep)


def run_retrain(spark: SparkSession, prepared_dir: str, models: str, requests: str, feedback: str, genres: str) -> None:
    """Fits an ensemble with the requests whose genre people confirmed, and keeps the better one in service."""
    prep = _prepared(spark, prepared_dir)
    first = req.first_arrivals(read_requests(spark, requests))
    live = confirmed_songs(first, spark.read.parquet(feedback), read_genres(spark, genres), prep.test)
    retrain(spark, prep, model_store(spark, models), live)


def run_score(spark: SparkSession, models: str, requests_path: str, out: str) -> None:
    ens = model_store(spark, models).load()
    judged = req.with_error(req.first_arrivals(read_requests(spark, requests_path)))
    answered = answers(judged, ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)
    answered.withColumn("response", response_text()).write.mode("errorifexists").parquet(out)


def run_score_table(spark: SparkSession, models: str, table: str, out: str, fmt: str = "parquet") -> None:
    """Adds a genre to every row of any table with a lyrics column."""
    ens = model_store(spark, models).load()
    rows = read_text_columns(spark, table) if fmt == "csv" else spark.read.parquet(table)
    scored = add_genre(rows, ens.text_model, ens.gbt, ens.lr, ens.nb, ens.labels)
    scored.write.mode("errorifexists").parquet(out)


def run_stream(
    spark: SparkSession, models: str, source: str, out: str, files: int | None = None, interval: str | None = None
) -> None:
    outputs = scoring_stream.StreamOutputs(out)
    start = lambda ensemble: scoring_stream.start_judging(spark, source, outputs, ensemble, files, interval)
    scoring_stream.LiveService(model_store(spark, models), start).run()


def run_answer(spark: SparkSession, models: str, source: str, out: str, files: int | None, interval: str | None) -> None:
    """Answers requests until the job is stopped."""
    start = lambda ensemble: scoring_stream.start_answering(spark, source, out, ensemble, files, interval or "1 second")
    scoring_stream.LiveService(model_store(spark, models), start).run()


def run_judge(
    spark: SparkSession, models: str, source: str, feedback: str, out: str, files: int | None = None, interval: str | None = None
) -> None:
    """Compares the answers to requests with the genres that people confirm for them."""
    start = lambda ensemble: start_judging_answers(spark, source, feedback, out, ensemble, 30, files, interval)
    scoring_stream.LiveService(model_store(spark, models), start).run()


def main(argv: list[str] | None = None) -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    p = argparse.ArgumentParser(prog="genrecast")
    sub = p.add_subparsers(dest="job", required=True)
    needs = {
        "prepare": ("songs", "out"),
        "train": ("prepared", "models"),
        "tune": ("prepared", "models"),
        "retrain": ("prepared", "models", "requests", "feedback", "genres"),
        "score": ("models", "out"),
        "stream": ("models", "source", "out"),
        "answer": ("models", "source", "out"),
        "judge": ("models", "source", "feedback", "out"),
        "grow": ("source", "out"),
    }
    jobs = {name: sub.add_parser(name) for name in needs}
    for name, options in needs.items():
        for option in options:
            jobs[name].add_argument(f"--{option}", required=True)
    what = jobs["score"].add_mutually_exclusive_group(required=True)
    what.add_argument("--requests", help="scoring requests, answered once each")
    what.add_argument("--table", help="any table with a lyrics column; every row gets a genre")
    for name in ("prepare", "score"):
        jobs[name].add_argument("--format", choices=["parquet", "csv"], default="parquet")
    for name in ("stream", "answer", "judge", "grow"):
        jobs[name].add_argument("--files-per-batch", type=int)
        jobs[name].add_argument("--interval", help='keep running and look for new files this often, such as "10 seconds"')
    args = p.parse_args(argv)
    if args.job == "score" and args.requests and args.format == "csv":
        p.error("requests are read from Parquet; --format csv goes with --table")
    spark = SparkSession.builder.appName(f"genrecast-{args.job}").getOrCreate()
    if args.job == "prepare":
        run_prepare(spark, args.songs, args.out, args.format)
    elif args.job == "train":
        run_train(spark, args.prepared, args.models)
    elif args.job == "tune":
        run_tune(spark, args.prepared, args.models)
    elif args.job == "retrain":
        run_retrain(spark, args.prepared, args.models, args.requests, args.feedback, args.genres)
    elif args.job == "score" and args.table:
        run_score_table(spark, args.models, args.table, args.out, args.format)
    elif args.job == "score":
        run_score(spark, args.models, args.requests, args.out)
    elif args.job == "judge":
        run_judge(spark, args.models, args.source, args.feedback, args.out, args.files_per_batch, args.interval)
    elif args.job == "grow":
        start_growing(spark, args.source, args.out, args.files_per_batch, args.interval).awaitTermination()
    elif args.job == "answer":
        run_answer(spark, args.models, args.source, args.out, args.files_per_batch, args.interval)
    else:
        run_stream(spark, args.models, args.source, args.out, args.files_per_batch, args.interval)


if __name__ == "__main__":
    main()
