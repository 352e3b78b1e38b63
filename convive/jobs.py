"""Ready-to-run jobs: each takes a Spark session and a data folder holding
the input tables as ``<name>.parquet`` and returns the job's DataFrame.

These compose the plan functions of :mod:`convive.plans`; they are what a
scheduler or notebook calls.  Nothing is collected to the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from convive.plans import (business, curation, evaluation, future, history, influence, model, newcomers,
                           prepare, quality, rings, sampling, serving, social, splits, staging, training, vocabulary)
from convive.session import checkpoint_root, materialize, scratch_path
from convive.sources import Tables


class Prepared:
    """Lazily built intermediate tables of the data preparation chain."""

    # Tables read by several later steps are written once as Parquet to the
    # shared checkpoint folder (as a production run writes them as tables):
    # later steps read them with column pruning instead of recomputing.
    SHARED = ("staged", "keyed", "curated", "edges", "groups", "vocab")

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True):
        self.t = Tables(spark, data_dir)
        self.spark = spark
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, fn):
        if name not in self._cache:
            df = fn()
            if self.materialize and name in self.SHARED:
                df = materialize(df, name)
            self._cache[name] = df
        return self._cache[name]

    def kept(self):
        return self._get("kept", lambda: staging.latest_versions(self.t.reviews()))

    def staged(self):
        return self._get("staged", lambda: staging.staged_from_kept(self.kept()))

    def quarantine(self):
        return self._get("quarantine", lambda: staging.quarantine_from_kept(self.kept()))

    def keyed(self):
        """What flags and interactions need of the staged rows: all but the long texts,
        which are written only for jobs that read them."""
        staged = self._cache.get("staged")
        staged = staging.staged_from_kept(self.kept()) if staged is None else staged
        return self._get("keyed", lambda: quality.with_text_key(staged).select(
            "review_id", "user_id", "business_id", "stars", "review_ts", "_tkey"))

    def flagged(self):
        return self._get("flagged", lambda: quality.flagged(self.keyed()))

    def flags(self):
        return self._get("flags", lambda: self.flagged().select(*quality.FLAG_COLUMNS))

    def curated(self):
        return self._get("curated", lambda: curation.curate(self.flagged()))

    def edges(self):
        return self._get("edges", lambda: social.social_edges(self.t.reviewers()))

    def groups(self):
        return self._get("groups", lambda: social.implicit_groups(self.curated(), self.edges()))

    def group_edges(self):
        return self._get("group_edges", lambda: social.group_item_edges(self.groups()))

    def capped(self):
        return self._get("capped", lambda: social.group_members_capped(self.groups()))

    def vocab(self):
        return self._get("vocab", lambda: vocabulary.index_vocabulary(
            self.curated(), self.groups(), self.group_edges()))

    def n_businesses(self):
        return vocabulary.business_count(self.curated(), self.group_edges())

    def popularity(self):
        return self._get("popularity", lambda: curation.item_popularity(self.curated()))

    def split(self):
        return self._get("split", lambda: splits.split_auto(self.group_edges()))

    def seen(self):
        return self._get("seen", lambda: social.group_seen_items(self.capped(), self.curated()))

    def group_prob(self):
        return self._get("group_prob", lambda: sampling.group_item_prob(
            self.seen(), self.n_businesses()))

    def last_out(self):
        return self._get("last_out", lambda: curation.leave_last_out(self.curated()))


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).staged()


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).quarantine()


def flag_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).flags()


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return quality.dq_report(p.flags(), p.quarantine())


def flag_rate_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_rates_by_business(Prepared(spark, data_dir).flagged())


def coordinated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coordinated_texts(Prepared(spark, data_dir).staged())


def spam_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rings.spam_rings(Prepared(spark, data_dir).staged())


def curated_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).curated()


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.user_features(Prepared(spark, data_dir).curated())


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return history.interaction_features(p.curated(), p.edges())


def user_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.user_items(Prepared(spark, data_dir).curated())


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.item_popularity(Prepared(spark, data_dir).curated())


def leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.leave_last_out(Prepared(spark, data_dir).curated())


def business_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return business.business_tags(t.businesses(), t.tag_keywords())


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return business.business_features(p.t.businesses(), p.t.tag_keywords(), p.staged())


def business_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return business.business_lookup(t.reviews(), t.businesses(), t.tag_keywords())


def social_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).edges()


def social_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return social.social_degree(p.t.reviewers(), p.edges())


def friend_covisits(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return social.friend_covisits(p.curated(), p.edges())


def observed_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often friends follow each user to a business, beside the learned influence."""
    p = Prepared(spark, data_dir)
    return influence.observed_influence(p.curated(), p.edges(), p.t.user_factors())


def implicit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).groups()


def group_item_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).group_edges()


def group_members_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).capped()


def avg_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.avg_group_size(Prepared(spark, data_dir).capped())


def group_seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return social.group_seen_items(p.capped(), p.curated())


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).vocab()


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).split()


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_random(Prepared(spark, data_dir).group_edges())


def group_item_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir).group_prob()


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_users(Prepared(spark, data_dir).last_out())


def proxy_members(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return sampling.proxy_members(p.group_edges(), p.curated())


def negatives_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return sampling.negatives_uv(p.curated(), p.popularity())


def negatives_gv(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    train = p.split().where(F.col("split") == "train")
    items = p.vocab().where(F.col("kind") == "business")
    return sampling.negatives_gv(train, p.group_prob(), p.popularity(), items)


def training_edges(p: Prepared) -> DataFrame:
    """(graph, edge_key): curated reviews ('uv') and train group edges ('gv')."""
    uv = p.curated().select(F.lit("uv").alias("graph"), F.col("review_id").alias("edge_key"))
    gv = (p.split().where(F.col("split") == "train")
          .select(F.lit("gv").alias("graph"),
                  F.concat_ws("|", "group_id", "business_id").alias("edge_key")))
    return uv.unionByName(gv)


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.epoch_batches(training_edges(Prepared(spark, data_dir)))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return prepare.run_counts(p)


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.test_set(Prepared(spark, data_dir))


# ------------------------------------------------------------ serving

def _items(t: Tables) -> DataFrame:
    return serving.item_table(t.item_factors(), t.businesses(), t.tag_keywords())


def recommend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return serving.recommend_users(t.rec_requests(), t.user_factors(), _items(t))


def recommend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return serving.recommend_groups(t.rec_requests(), t.user_factors(), _items(t))


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return serving.serve_requests(t.rec_requests(), t.user_factors(), _items(t))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return serving.rejected_requests(t.rec_requests(), t.user_factors())


def member_influences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return serving.member_influences(t.rec_requests(), t.user_factors())


def filter_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return serving.filter_candidates(t.rec_requests(), _items(t))


# ------------------------------------------------------------ model jobs

def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model.model_stats(t.user_factors(), t.item_factors())


def _group_emb(p: Prepared) -> DataFrame:
    return p._get("group_emb", lambda: model.group_embeddings(p.capped(), p.t.user_factors()))


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_emb(Prepared(spark, data_dir))


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model.recommend_all_users(t.user_factors(), t.item_factors())


def recommend_implicit_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return model.recommend_implicit_groups(_group_emb(p), p.t.item_factors())


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    items = p.t.item_factors()
    return model.recommendation_coverage(
        model.recommend_all_users(p.t.user_factors(), items),
        model.recommend_implicit_groups(_group_emb(p), items), items, p.t.businesses())


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return model.similar_businesses(t.item_factors(), t.businesses())


def score_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return model.score_interactions(p.curated(), p.t.user_factors(), p.t.item_factors())


def score_group_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return model.score_group_edges(p.group_edges(), _group_emb(p), p.t.item_factors())


# ------------------------------------------------------------ evaluation jobs

def rank_group_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return evaluation.rank_group_targets(p.split(), _group_emb(p), p.t.item_factors())


def eval_groups_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.metrics(rank_group_targets(spark, data_dir))


def eval_groups_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal group evaluation split by capped group size."""
    p = Prepared(spark, data_dir)
    ranks = evaluation.rank_group_targets(p.split(), _group_emb(p), p.t.item_factors())
    return evaluation.metrics_by_group_size(ranks, p.capped())


def eval_groups_random(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    split = splits.split_random(p.group_edges())
    proxy = sampling.proxy_members(p.group_edges(), p.curated())
    return evaluation.eval_groups_random(split, proxy, p.t.user_factors(), p.t.item_factors())


def _rank_users(p: Prepared, guard: bool) -> DataFrame:
    return evaluation.rank_user_targets(p.last_out(), p.curated(), p.t.user_factors(),
                                        p.t.item_factors(), guard_target=guard)


def rank_user_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rank_users(Prepared(spark, data_dir), False)


def eval_users_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.metrics(rank_user_targets(spark, data_dir))


def eval_users_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.metrics(_rank_users(Prepared(spark, data_dir), True))


def eval_users_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-last-out user evaluation over trusted interactions only: held-out
    targets and masked history both come from the trusted subset."""
    p = Prepared(spark, data_dir)
    trusted = p.curated().where(F.col("trusted"))
    ranks = evaluation.rank_user_targets(curation.leave_last_out(trusted), trusted,
                                         p.t.user_factors(), p.t.item_factors())
    return evaluation.metrics(ranks)


def eval_users_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    sampled = p.last_out().join(sampling.sample_users(p.last_out()), "user_id", "left_semi")
    return evaluation.metrics(evaluation.rank_user_targets(
        sampled, p.curated(), p.t.user_factors(), p.t.item_factors()))


def eval_users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return evaluation.eval_users_distinct(p.curated(), p.t.user_factors(), p.t.item_factors())


def eval_popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return evaluation.eval_popularity_baseline(p.split(), p.capped(), p.popularity(), p.vocab())


def all_protocols(p: Prepared) -> DataFrame:
    return evaluation.evaluation_report({
        "groups_temporal": evaluation.metrics(
            evaluation.rank_group_targets(p.split(), _group_emb(p), p.t.item_factors())),
        "users_last": evaluation.metrics(_rank_users(p, False)),
        "users_guarded": evaluation.metrics(_rank_users(p, True)),
        "popularity": evaluation.eval_popularity_baseline(p.split(), p.capped(), p.popularity(),
                                                          p.vocab()),
    })


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_protocols(Prepared(spark, data_dir))


def eval_future_visits(spark: SparkSession, data_dir: str, cfg: training.TrainConfig | None = None) -> DataFrame:
    """How well a model trained on the past alone foresees later visits, beside popularity."""
    p = Prepared(spark, data_dir)
    past = future.Past(p.curated(), p.groups(), p.group_edges(), p.capped(), p.split())
    trainer = training.Trainer(spark, scratch_path(spark, "past-model"), cfg)
    factors = training.factors_from_state(trainer.fit(**prepare.training_inputs(
        past.curated, past.edges, past.members, past.vocabulary)))
    return future.eval_future_visits(past, factors)


# ------------------------------------------------------------ training jobs

def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.init_factors(Prepared(spark, data_dir).vocab())


def training_inputs(p: Prepared) -> dict:
    train = p.split().where(F.col("split") == "train").select("group_id", "business_id")
    gv = train.join(p.group_edges().select("group_id", "business_id", "edge_weight"),
                    ["group_id", "business_id"])
    return prepare.training_inputs(p.curated(), gv, p.capped(), p.vocab())


def train(spark: SparkSession, data_dir: str, run_dir: str | None = None,
          cfg: training.TrainConfig | None = None, **limits):
    """Train in ``run_dir`` and return (trainer, state).

    Without ``run_dir`` the run folder is derived from the input files (path,
    size and time of change) and the configuration under the checkpoint root,
    so a repeated call goes on with or reuses the same run, and changed input
    starts a new one.
    """
    cfg = cfg or training.TrainConfig()
    p = Prepared(spark, data_dir)
    if run_dir is None:
        key = hashlib.md5(f"{_input_files(p.t.reviews())}|{_input_files(p.t.reviewers())}|{cfg}".encode())
        run_dir = f"{checkpoint_root(spark).rstrip('/')}/train-{key.hexdigest()[:16]}"
    trainer = training.Trainer(spark, run_dir, cfg)
    if trainer.last_epoch() == cfg.epochs:
        return trainer, trainer.state()
    return trainer, trainer.fit(**training_inputs(p), **limits)


def _input_files(df: DataFrame) -> str:
    """Tells apart the contents of the files below a table at different times."""
    f = "_metadata.file_"
    files = df.select(f"{f}path", f"{f}size", f"{f}modification_time").distinct()
    return str(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def train_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    _, state = train(spark, data_dir)
    return training.factors_from_state(state)


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    trainer, _ = train(spark, data_dir)
    return trainer.epoch_loss()


def adam_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors after the first optimizer step of a fresh training run, for
    the rows the step changed, with the largest change per row."""
    trainer, state = train(spark, data_dir, run_dir=scratch_path(spark, "adam-step"),
                           stop_after=1, most_steps=1)
    f0 = trainer.state(0).select(
        "kind", "id", F.col("vec").alias("vec_before"))
    return (state.join(f0, ["kind", "id"])
            .withColumn("max_change", F.array_max(
                F.zip_with("vec", "vec_before", lambda a, b: F.abs(a - b))))
            .where(F.col("max_change") > 0)
            .select("kind", "id", F.transform("vec", lambda x: x.cast("float")).alias("vec"),
                    F.col("gamma").cast("float").alias("gamma"), "max_change"))


def fit_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir)
    return newcomers.fit_new_users(p.curated(), p.t.user_factors(), p.t.item_factors(), p.popularity())


def merge_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage deliveries before 2024-01-01 UTC, merge the rest in place into
    the kept-version table (a new folder under the checkpoint root), and
    return the staged table."""
    t = Tables(spark, data_dir)
    return staging.merge_reviews(spark, t.reviews(), scratch_path(spark, "staged"))
