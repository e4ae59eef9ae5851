"""Spending-day clusters: per-user k-means, profiles and one pooled model.

Per-user clustering groups by user, but its input is one row per spending
day, so a group is bounded by the calendar (hundreds of rows) however many
transactions the user has.  The pooled model uses MLlib's distributed
k-means, then Lloyd steps written as DataFrame aggregates until the
assignment is a fixed point; only the k centroids reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.summaries import daily_spend_features
from ledgerflow.session import ship_package

FEATURES = ["daily_total", "transaction_count", "avg_amount", "amount_std"]
Z = [f"z_{c}" for c in FEATURES]
K = 3
SEED = 42
MIN_DAYS = 5


def daily_feature_zscores(daily: DataFrame) -> DataFrame:
    """Standardise each day's four features against the user's own days
    (population deviation; 0 where the deviation is 0)."""
    stats = daily.groupBy("user_id").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in FEATURES],
        *[F.when(F.min(c) == F.max(c), F.lit(0.0))
          .otherwise(F.stddev_pop(F.col(c).cast("double"))).alias(f"_s_{c}") for c in FEATURES])
    j = daily.join(stats, "user_id")
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}"))
                / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(f"z_{c}") for c in FEATURES]
    return j.select("user_id", "day", *z)


def _greedy_seeds(distinct: np.ndarray, k: int, rng: np.random.RandomState) -> np.ndarray:
    """Greedy k-means++: each new centre is the best of a few D^2-sampled candidates."""
    trials = 2 + int(np.log(k))
    centers = [distinct[rng.randint(len(distinct))]]
    closest = ((distinct - centers[0]) ** 2).sum(axis=1)
    while len(centers) < k:
        total = closest.sum()
        if total <= 0:
            break
        picks = rng.choice(len(distinct), size=trials, p=closest / total)
        cand = ((distinct[None, :, :] - distinct[picks][:, None, :]) ** 2).sum(-1)
        pots = np.minimum(closest[None, :], cand)
        best = int(pots.sum(axis=1).argmin())
        centers.append(distinct[picks[best]])
        closest = pots[best]
    return np.array(centers)


def _lloyd_once(points: np.ndarray, distinct: np.ndarray, k: int, rng: np.random.RandomState
                ) -> tuple[np.ndarray, np.ndarray]:
    centers = _greedy_seeds(distinct, k, rng)
    labels = None
    while True:
        d = ((points[:, None, :] - centers[None]) ** 2).sum(-1)
        new = d.argmin(axis=1)
        if labels is not None and np.array_equal(new, labels):
            return labels, centers
        counts = np.bincount(new, minlength=len(centers))
        used = np.flatnonzero(counts)
        remap = np.full(len(centers), -1)
        remap[used] = np.arange(len(used))
        labels = remap[new]
        sums = np.stack([np.bincount(labels, weights=points[:, j], minlength=len(used))
                         for j in range(points.shape[1])], axis=1)
        centers = sums / counts[used][:, None]


def lloyd(points: np.ndarray, k: int = K, seed: int = SEED, n_init: int = 1) -> np.ndarray:
    """k-means on a small array.

    ``n_init`` greedy k-means++ starts drawn from one seeded generator; each runs
    Lloyd steps until the assignment stops changing (empty clusters are
    dropped, so every centroid is the mean of its points and every point is
    nearest its own centroid).  The start with the smallest within-cluster
    sum of squares wins.
    """
    rng = np.random.RandomState(seed)
    distinct = np.unique(points, axis=0)
    k = min(k, len(distinct))
    best, best_sse = None, np.inf
    for _ in range(n_init):
        labels, centers = _lloyd_once(points, distinct, k, rng)
        sse = ((points - centers[labels]) ** 2).sum()
        if sse < best_sse - 1e-12:
            best, best_sse, best_centers = labels, sse, centers
    # Number clusters by ascending mean daily total so ids are stable.
    order = np.argsort(best_centers[:, 0], kind="stable")
    return np.argsort(order)[best]


def _cluster_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cluster numbers for rows in order of user and day; a user may go on in the next batch."""
    def clustered(days: pd.DataFrame) -> pd.DataFrame:
        users = np.flatnonzero(np.diff(days["user_id"].to_numpy())) + 1
        labels = [lloyd(points) for points in np.split(days[Z].to_numpy(dtype=float), users)]
        return days[["user_id", "day"]].assign(cluster_id=np.concatenate(labels).astype("int32"))

    rest = None
    for days in batches:
        if rest is not None:
            days = pd.concat([rest, days], ignore_index=True)
        if len(days):
            last = days["user_id"].searchsorted(days["user_id"].iloc[-1])
            rest = days[last:]
            if last:
                yield clustered(days[:last])
    if rest is not None:
        yield clustered(rest)


def assign_user_clusters(z: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """(user_id, day, cluster_id) for users with at least ``min_days`` days.

    Python gets many users at a time, because handing them over one by one
    takes longer than clustering them.
    """
    days = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    eligible = (z.where(F.col("user_id").isNotNull()).repartition("user_id").withColumn("_days", days)
                .where(F.col("_days") >= min_days)
                .select("user_id", F.unix_date("day").alias("day"), *Z).sortWithinPartitions("user_id", "day"))
    ship_package(z.sparkSession)
    return (eligible.mapInPandas(_cluster_days, "user_id long, day int, cluster_id int")
            .withColumn("day", F.date_from_unix_date("day")))


def cluster_profiles(assigned: DataFrame, daily: DataFrame) -> DataFrame:
    """Per (user, cluster): size, mean daily spend, count and amount, and a label."""
    j = assigned.join(daily, ["user_id", "day"])
    per = j.groupBy("user_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("days_count"),
        F.avg(F.col("daily_total").cast("double")).alias("avg_daily_spend"),
        F.sum("transaction_count").alias("_tx_sum"),
        F.avg("transaction_count").alias("avg_transactions"),
        F.avg("avg_amount").alias("avg_amount"))
    base = j.groupBy("user_id").agg(F.count(F.lit(1)).alias("_u_days"),
                                    F.sum("transaction_count").alias("_u_tx"),
                                    F.avg("avg_amount").alias("_u_amount"))
    p = per.join(base, "user_id")
    # mean count in cluster > 1.2 x user mean count, cross-multiplied on integers
    frequent = F.col("_tx_sum") * F.col("_u_days") * 10 > F.col("_u_tx") * F.col("days_count") * 12
    label = (F.when(frequent, "frequent_small")
             .when(F.col("avg_amount") > F.lit(1.5) * F.col("_u_amount"), "occasional_large")
             .otherwise("regular"))
    return p.select("user_id", "cluster_id", "days_count", "avg_daily_spend", "avg_transactions",
                    "avg_amount", label.alias("pattern_type"))


def spending_day_clusters(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(days, profiles)`` from one assignment."""
    daily = daily_spend_features(tx)
    assigned = assign_user_clusters(daily_feature_zscores(daily))
    assigned = assigned.checkpoint()
    profiles = cluster_profiles(assigned, daily)
    days = assigned.join(profiles.select("user_id", "cluster_id", "pattern_type"),
                         ["user_id", "cluster_id"]).select("user_id", "day", "cluster_id",
                                                           "pattern_type")
    return days, profiles


def _distances(centers: list[list[float]]) -> list[Column]:
    return [sum(((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(Z)), F.lit(0.0))
            for c in centers]


def _nearest(centers: list[list[float]]) -> Column:
    dist = _distances(centers)
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        best = F.when(dist[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dist[i])
    return best


def pooled_day_clusters(tx: DataFrame, min_days: int = MIN_DAYS) -> tuple[DataFrame, list[list[float]]]:
    """One k-means over all eligible users' days.  Returns ``(days, centroids)``.

    Without any eligible user there are no rows and no centroids.
    """
    daily = daily_spend_features(tx)
    z = daily_feature_zscores(daily)
    days = z.groupBy("user_id").agg(F.count(F.lit(1)).alias("_days"))
    pts = z.join(days.where(F.col("_days") >= min_days).select("user_id"), "user_id").checkpoint()
    if pts.isEmpty():
        return pts.select("user_id", "day", F.lit(0).alias("cluster_id")), []
    model = KMeans(k=K, seed=SEED, featuresCol="vec", maxIter=50, tol=0.0).fit(
        pts.select(array_to_vector(F.array(*Z)).alias("vec")))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    moved, least = True, float("inf")
    while moved:  # until no day changes its cluster, or only rounding would move one
        distances = _distances(centers)
        own = F.least(*distances) if len(distances) > 1 else distances[0]
        labelled = pts.withColumn("cluster_id", _nearest(centers)).withColumn("_distance", own)
        rows = labelled.groupBy("cluster_id").agg(*[F.avg(z).alias(z) for z in Z], F.sum("_distance").alias("_distance")) \
            .orderBy("cluster_id").collect()
        distance = sum(r["_distance"] for r in rows)
        if distance >= least:
            break
        least = distance
        new = [[float(r[z]) for z in Z] for r in rows]
        moved = not pts.where(_nearest(centers) != _nearest(new)).isEmpty()
        centers = new
    out = pts.select("user_id", "day", _nearest(centers).cast("int").alias("cluster_id"))
    return out, centers
