"""Publishing runs: the batch jobs of :mod:`convive.jobs` with their results
written as tables below an output folder.

Every table is written with :func:`convive.sources.sinks.write_table` (a new
numbered version), so a failed run leaves the
previous version readable and running again gives the same content.
Metrics are appended with the run time to results tables, so successive
runs can be compared.  Each function returns ``{table name: path}``; read a
table back with :func:`convive.sources.sinks.read_current`.

Tables that several outputs read (staged reviews, curated interactions,
groups, vocabulary) are written once to the shared checkpoint folder by
:class:`convive.jobs.Prepared`, so each output below reads them instead of
recomputing the chain.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convive import jobs
from convive.plans import business, curation, evaluation, model, prepare, serving, training
from convive.session import checkpoint_root, scratch_path
from convive.sources import Tables
from convive.sources.sinks import publish_release, read_release, release_tables, write_table


def _write(out_dir: str, tables: dict) -> dict[str, str]:
    root = out_dir.rstrip("/")
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{root}/{name}"
        write_table(df, paths[name])
    return paths


def publish_staging(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Staged reviews (one typed current row per review id) and the
    quarantine of rejected reviews with reasons.  The raw table is read with
    its explicit schema and a mismatch fails the run."""
    p = jobs.Prepared(spark, data_dir)
    return _write(out_dir, {"staged_reviews": p.staged(), "quarantined_reviews": p.quarantine()})


def publish_preparation(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Curated interactions, user and business features, the social graph,
    implicit group membership and group-business edges.  Fails when a
    business id occurs twice in the business table."""
    p = jobs.Prepared(spark, data_dir)
    return _write(out_dir, {
        "curated_interactions": p.curated(),
        "user_features": curation.user_features(p.curated()),
        "business_features": business.business_features(p.t.businesses(), p.t.tag_keywords(),
                                                        p.staged()),
        "social_edges": p.edges(),
        "group_members": p.groups(),
        "group_item_edges": p.group_edges(),
    })


def publish_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """The trainer's inputs (id maps, capped membership, weighted edges,
    train and test group edges) and an appended row of run counts."""
    prepare.write_training_set(jobs.Prepared(spark, data_dir), out_dir)
    return out_dir


def publish_training(spark: SparkSession, data_dir: str, out_dir: str, **settings) -> dict[str, str]:
    """Trains on the current reviews and writes what serving reads:
    ``user_factors`` and ``item_factors``, and the mean loss per epoch and
    graph as ``epoch_loss``."""
    trainer, state = jobs.train(spark, data_dir, **settings)
    factors = training.factors_from_state(state)
    return _write(out_dir, {
        "user_factors": factors.where("kind = 'user'").selectExpr("id as user_id", "vec", "gamma"),
        "item_factors": factors.where("kind = 'business'").selectExpr("id as business_id", "vec"),
        "epoch_loss": trainer.epoch_loss(),
    })


def retrain_and_serve(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      cfg: training.TrainConfig | None = None) -> DataFrame:
    """Trains on all current reviews and answers every request by the new factors.

    The prepared tables are written first and trained from; their content names the
    training run, so changed reviews always start a new one and a stopped one goes on.
    One release below ``out_dir`` then holds ``user_factors``, ``item_factors``,
    ``epoch_loss``, and after it another one the ``answers`` made from those tables,
    ``rejected_requests`` and ``member_influences`` beside them.  Returns the answers.
    """
    out = (out_dir or scratch_path(spark, "retrained")).rstrip("/")
    prepare.write_training_set(jobs.Prepared(spark, data_dir), f"{out}/training")
    inputs, content = prepare.read_training_set(spark, f"{out}/training")
    cfg = cfg or training.TrainConfig()
    key = hashlib.md5(f"{content}|{cfg}".encode()).hexdigest()[:16]
    trainer = training.Trainer(spark, f"{checkpoint_root(spark).rstrip('/')}/retrain-{key}", cfg)
    factors = training.factors_from_state(trainer.fit(**inputs))
    model_dir, answer_dir = f"{out}/model", f"{out}/answers"
    publish_release({
        "user_factors": factors.where("kind = 'user'").selectExpr("id as user_id", "vec", "gamma"),
        "item_factors": factors.where("kind = 'business'").selectExpr("id as business_id", "vec"),
        "epoch_loss": trainer.epoch_loss(),
    }, model_dir)
    users, items = (read_release(spark, model_dir, t) for t in ("user_factors", "item_factors"))
    t = Tables(spark, data_dir)
    requests = t.rec_requests()
    table = serving.item_table(items, t.businesses(), t.tag_keywords())
    publish_release({
        "answers": serving.serve_requests(requests, users, table),
        "rejected_requests": serving.rejected_requests(requests, users),
        "member_influences": serving.member_influences(requests, users),
    }, answer_dir)
    return read_release(spark, answer_dir, "answers")


#: Tables to which each run adds its rows.
RUN_TABLES = ("evaluation_report", "run_counts")


def publish_all(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Runs the batch jobs and publishes their results as one release of 15 tables,
    named after the jobs.  Metrics and counts are added to those of earlier runs, with
    the run's time as ``run_ts``.  A run that stops leaves the last release in place."""
    p = jobs.Prepared(spark, data_dir)
    p.staged()  # first, so that all later tables are made from it
    t, emb = p.t, jobs._group_emb(p)
    items = serving.item_table(t.item_factors(), t.businesses(), t.tag_keywords())
    requests, users = t.rec_requests(), t.user_factors()
    now = F.lit(datetime.now(timezone.utc))
    return publish_release({
        "stage_reviews": p.staged(),
        "quarantine_reviews": p.quarantine(),
        "curated_interactions": p.curated(),
        "user_features": curation.user_features(p.curated()),
        "business_features": business.business_features(t.businesses(), t.tag_keywords(), p.staged()),
        "social_edges": p.edges(),
        "implicit_groups": p.groups(),
        "group_item_edges": p.group_edges(),
        "serve_requests": serving.serve_requests(requests, users, items),
        "rejected_requests": serving.rejected_requests(requests, users),
        "member_influences": serving.member_influences(requests, users),
        "recommend_all_users": model.recommend_all_users(users, t.item_factors()),
        "recommend_implicit_groups": model.recommend_implicit_groups(emb, t.item_factors()),
        "evaluation_report": jobs.all_protocols(p).withColumn("run_ts", now),
        "run_counts": prepare.run_counts(p).withColumn("run_ts", now),
    }, out_dir, appended=RUN_TABLES)


def describe_release(spark: SparkSession, out_dir: str) -> DataFrame:
    """(table_name, column_name, data_type, n_rows, n_nulls) of each column of the
    newest release, as read back."""
    def columns(name: str) -> DataFrame:
        df = read_release(spark, out_dir, name)
        counts = df.agg(F.count("*").alias("n_rows"), *(F.count_if(F.col(c).isNull()).alias(f"null_{i}")
                                                        for i, c in enumerate(df.columns)))
        return counts.select("n_rows", F.inline(F.array(*(
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
                     F.col(f"null_{i}").alias("n_nulls")) for i, (c, kind) in enumerate(df.dtypes)))))

    found = reduce(DataFrame.unionByName, map(columns, release_tables(spark, out_dir)))
    return found.select("table_name", "column_name", "data_type", "n_rows", "n_nulls")


def publish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes one release to a new folder and describes it as readers find it."""
    out = scratch_path(spark, "published")
    publish_all(spark, data_dir, out)
    return describe_release(spark, out)


def publish_recommendations(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Answers to the request table (user and group requests together), the
    rejected requests with reasons, the member influences of answered
    requests and the precomputed top ten of every user.  Fails when a
    factor table holds an id twice."""
    t = Tables(spark, data_dir)
    items = serving.item_table(t.item_factors(), t.businesses(), t.tag_keywords())
    requests, users = t.rec_requests(), t.user_factors()
    model.model_stats(users, t.item_factors())
    return _write(out_dir, {
        "answers": serving.serve_requests(requests, users, items),
        "rejected_requests": serving.rejected_requests(requests, users),
        "member_influences": serving.member_influences(requests, users),
        "user_top10": model.recommend_all_users(users, t.item_factors()),
    })


def publish_evaluation(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Appends the metrics of every protocol as (protocol, metric, value)
    rows, each stamped with the run time, to the results table
    ``eval_metrics``."""
    path = f"{out_dir.rstrip('/')}/eval_metrics"
    evaluation.write_metrics(jobs.evaluation_report(spark, data_dir), path)
    return {"eval_metrics": path}
