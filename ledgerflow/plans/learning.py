"""Model queries: training data, features, forests, scoring, per-category
linear models and spending-day clusters.

Fitted models live under ``<shared root>/ledgerflow-models/<key>``, with one key
per stored tables and set of users trained on, so that scoring reuses what
training saved for the same rows and no others.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerflow.operators import clustering, evaluation, features, models, regression
from ledgerflow.session import materialize, shared_root
from ledgerflow.sources.tables import read_table

AS_OF = dt.date(2024, 8, 31)


def model_dir(spark: SparkSession, root: str, users=None) -> str:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    scope = "all"
    if isinstance(users, DataFrame):
        scope = str(tuple(users.select("user_id").distinct().agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("user_id"))).first()))
    elif users is not None:
        scope = str(sorted({int(u) for u in users}))
    key = hashlib.sha1(f"{files.makeQualified(path)} {scope}".encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/ledgerflow-models/{key}"


def _training(spark, root, users=None):
    return features.training_set(read_table(spark, root, "ledger"), users)


def training_set(spark: SparkSession, root: str, users=None) -> DataFrame:
    return _training(spark, root, users)


def label_codes(spark: SparkSession, root: str, users=None) -> DataFrame:
    return features.label_codes(_training(spark, root, users))


def _materialised_training(spark, root, users):
    # The training set feeds the vocabulary, the document count and the weights;
    # writing it once keeps each of them from re-reading and re-checking the ledger.
    return materialize(_training(spark, root, users), "training-set")


def note_tfidf(spark: SparkSession, root: str, users=None) -> DataFrame:
    tr = _materialised_training(spark, root, users)
    return features.tfidf_weights(tr, features.fit_vocabulary(tr)).select("id", "term", "weight")


def feature_vectors(spark: SparkSession, root: str, users=None) -> DataFrame:
    tr = _materialised_training(spark, root, users)
    codes = materialize(features.label_codes(tr), "label-codes")
    return features.feature_vectors(tr, features.fit_vocabulary(tr), codes)


def _fitted_inputs(spark, root, users):
    tr = _materialised_training(spark, root, users)
    codes = materialize(features.label_codes(tr), "label-codes")
    vocab = materialize(features.fit_vocabulary(tr), "vocabulary")
    vectors = materialize(features.feature_vectors(tr, vocab, codes), "feature-vectors")
    return tr, codes, vocab, vectors


def train_category_classifier(spark: SparkSession, root: str, users=None) -> DataFrame:
    tr, codes, vocab, vectors = _fitted_inputs(spark, root, users)
    clf, labels = models.fit_category_classifier(vectors, tr)
    path = model_dir(spark, root, users)
    clf.write().overwrite().save(f"{path}/classifier-only/classifier")
    labels.write().overwrite().save(f"{path}/classifier-only/labels")
    vocab.write.mode("overwrite").parquet(f"{path}/classifier-only/vocabulary")
    codes.write.mode("overwrite").parquet(f"{path}/classifier-only/codes")
    fitted = models.LedgerModels(clf, None, labels, vocab, codes)
    return models.predict_categories(fitted, vectors)


def train_amount_regressor(spark: SparkSession, root: str, users=None) -> DataFrame:
    tr, codes, vocab, vectors = _fitted_inputs(spark, root, users)
    reg = models.fit_amount_regressor(vectors, tr, vocab.count())
    reg.write().overwrite().save(f"{model_dir(spark, root, users)}/regressor-only/regressor")
    fitted = models.LedgerModels(None, reg, None, vocab, codes)
    return models.predict_amounts(fitted, vectors)


TRAINING_REPORT = StructType([StructField("status", StringType()),
                              StructField("training_rows", LongType()),
                              StructField("categories", LongType()),
                              StructField("vocabulary_size", IntegerType())])


def model_training(spark: SparkSession, root: str, users=None) -> DataFrame:
    """Train and save both forests with codes and vocabulary; one report row."""
    tr = _training(spark, root, users).checkpoint()
    n = tr.count()
    if n == 0:
        return spark.createDataFrame([("too_few_rows", 0, 0, 0)], TRAINING_REPORT)
    fitted = models.train_models(tr_source(spark, root), users)
    models.save_models(fitted, model_dir(spark, root, users))
    cats = tr.select(F.count_distinct("category")).first()[0]
    return spark.createDataFrame([("trained", n, cats, fitted.vocabulary.count())],
                                 TRAINING_REPORT)


def tr_source(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger")


def load_or_train(spark: SparkSession, root: str, users=None) -> models.LedgerModels:
    """The saved models; they are trained first only if none were ever saved."""
    path = model_dir(spark, root, users)
    if not models.are_saved(spark, path):
        fitted = models.train_models(tr_source(spark, root), users)
        if fitted is None:
            raise ValueError("too few expense rows to train the models")
        models.save_models(fitted, path)
    return models.load_models(spark, path)


def category_scoring(spark: SparkSession, root: str, users=None) -> DataFrame:
    fitted = load_or_train(spark, root, users)
    return models.score_requests(fitted, read_table(spark, root, "classify_requests"))


def category_amount_models(spark: SparkSession, root: str) -> DataFrame:
    return regression.category_amount_models(read_table(spark, root, "ledger"))


def category_spend_estimates(spark: SparkSession, root: str) -> DataFrame:
    fitted = regression.category_amount_models(read_table(spark, root, "ledger"))
    return regression.category_spend_estimates(fitted, read_table(spark, root, "estimate_requests"))


def daily_feature_zscores(spark: SparkSession, root: str) -> DataFrame:
    from ledgerflow.operators.summaries import daily_spend_features
    return clustering.daily_feature_zscores(daily_spend_features(read_table(spark, root, "ledger")))


def spending_day_clusters(spark: SparkSession, root: str) -> DataFrame:
    return clustering.spending_day_clusters(read_table(spark, root, "ledger"))[0]


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    return clustering.spending_day_clusters(read_table(spark, root, "ledger"))[1]


def pooled_spending_day_clusters(spark: SparkSession, root: str) -> DataFrame:
    days, centers = clustering.pooled_day_clusters(read_table(spark, root, "ledger"))
    rows = [(i, *c) for i, c in enumerate(centers)]
    spark.createDataFrame(rows, ", ".join(["cluster_id long", *(f"{z} double" for z in clustering.Z)])).write.mode("overwrite") \
        .parquet(f"{model_dir(spark, root)}/day_centroids")
    return days


def category_model_report(spark: SparkSession, root: str, as_of=AS_OF, users=None) -> DataFrame:
    """The category classifier tested on the transactions from the month of ``as_of`` on."""
    return evaluation.category_model_report(read_table(spark, root, "ledger"), as_of, users)
