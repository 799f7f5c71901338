"""Model-side operators: splits, scaling, k-means selection, metrics and curves.

Fitting uses MLlib estimators; everything around them (splits, class weights,
metrics, thresholds, curves) is expressed as DataFrame aggregates so only
model parameters and a handful of scalars reach the driver.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.arith import safe_ratio
from ledgerline.operators.ordering import global_rank, running_totals
from ledgerline.session import stored


def hash_unit(key: F.Column, seed: int) -> F.Column:
    """Deterministic value in [0, 1) from (seed, key): a per-row coin that ignores partitioning."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_split(df: DataFrame, key: str, label: str, train_fraction: float = 0.7,
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Exact per-class split: within each class, rows ordered by a seeded hash of the key,
    the first round(fraction * class size) go to training."""
    with_u = df.withColumn("_u", hash_unit(F.col(key).cast("string"), seed))
    ranked = global_rank(with_u, ["_u", key], by=label, rank_col="_r")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    marked = ranked.join(F.broadcast(sizes), label).withColumn(
        "_train", F.col("_r") <= F.round(F.col("_n") * F.lit(train_fraction)))
    marked = marked.drop("_u", "_r", "_n").cache()
    return marked.filter("_train").drop("_train"), marked.filter(~F.col("_train")).drop("_train")


def stratified_folds(df: DataFrame, key: str, label: str, folds: int, seed: int = 42) -> DataFrame:
    """``df`` with ``fold`` from 0 to ``folds`` - 1; the folds' shares of each class differ by one row at most."""
    with_u = df.withColumn("_u", hash_unit(F.concat_ws(":", F.lit("fold"), F.col(key).cast("string")), seed))
    ranked = global_rank(with_u, ["_u", key], by=label, rank_col="_r")
    return ranked.withColumn("fold", F.pmod(F.col("_r") - 1, F.lit(folds)).cast("int")).select(*df.columns, "fold")


def standardize(df: DataFrame, cols: list[str], suffix: str = "") -> tuple[DataFrame, dict]:
    """Z-scores with population sd (a constant column becomes 0); returns the scaler stats."""
    row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    stats = {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}
    out = df
    for c, (m, s) in stats.items():
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(c + suffix, z.cast("double"))
    return out, stats


def _sq_dist(cols: list[str], center: list[float]) -> F.Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, center)]
    return sum(terms[1:], terms[0])


def _nearest(cols: list[str], centers: list[list[float]]) -> F.Column:
    cands = F.array(*[F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("k")) for i, c in enumerate(centers)])
    return F.array_min(cands)


def _packed(df: DataFrame, cols: list[str]) -> RDD:
    """The doubles in ``cols`` as kept blocks of some thousand rows, one column after the other in each."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                block = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    return df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(pack, "block binary").rdd.map(
        lambda r: bytes(r.block)).persist(StorageLevel.MEMORY_AND_DISK)


def _sum_over(blocks: RDD, width: int, measure) -> np.ndarray:
    """Sum of the flat array ``measure(x)`` over all blocks, where ``x`` has one line for each of ``width`` columns."""
    def add(part):
        totals = [measure(np.frombuffer(block).reshape(width, -1)) for block in part]
        return [sum(totals)] if totals else []

    return sum(blocks.mapPartitions(add).collect())  # one short array per task


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre, added up column by column like :func:`_sq_dist`."""
    far = np.zeros((len(centers), x.shape[1]))
    for value, center in zip(x, centers.T):
        gap = value - center[:, None]
        far += gap * gap
    return far


def _cluster_totals(blocks: DataFrame, centers: list[np.ndarray]) -> list[np.ndarray]:
    """For each set of centres one line per centre with the sums over the rows nearest to it.

    These are the sums of their columns, squared lengths, distances and squared distances, and their number.
    """
    def measure(x):
        square, totals = (x * x).sum(axis=0), []
        for c in centers:
            far = _distances(x, c)
            own, near = far.argmin(axis=0), far.min(axis=0)
            totals += [np.bincount(own, v, len(c)) for v in (*x, square, np.sqrt(near), near, None)]
        return np.concatenate(totals)

    width = centers[0].shape[1]
    flat = _sum_over(blocks, width, measure)
    ends = np.cumsum([len(c) * (width + 4) for c in centers])
    return [t.reshape(width + 4, -1).T for t in np.split(flat, ends[:-1])]


def lloyd_many(df: DataFrame, cols: list[str], starts: dict[int, list[list[float]]],
               tol: float = 1e-9):
    """Lloyd iterations for several k at once: one pass per round for every k.

    Each task returns the sums of every cluster over its rows, so what reaches
    the driver doesn't grow with the rows. A k stops changing once its centres
    are fixed, which makes every point's own cluster mean its nearest centre.
    Empty clusters are dropped. Returns {k: (centres, cost)}.
    """
    blocks = _packed(df, cols)
    centers = {k: np.array(v, dtype=float) for k, v in starts.items()}
    done: dict[int, float] = {}
    while todo := [k for k in centers if k not in done]:
        for k, total in zip(todo, _cluster_totals(blocks, [centers[k] for k in todo])):
            total = total[total[:, -1] > 0]
            new, old = total[:, :len(cols)] / total[:, -1:], centers[k]
            if len(new) == len(old) and (np.abs(new - old) <= tol * np.maximum(1.0, np.abs(old))).all():
                done[k] = float(total[:, -2].sum())
            centers[k] = new
    blocks.unpersist()
    return {k: (centers[k].tolist(), done[k]) for k in centers}


def kmeans_starts(df: DataFrame, cols: list[str], ks, seed: int = 42) -> dict[int, list[list[float]]]:
    """Initial centres per k: those with which MLlib's k-means begins (k-means||)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=cols, outputCol="_features").transform(df.select(*cols)).select("_features").cache()
    vec.count()  # kept before the fits, which run side by side

    def start(k):
        model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=0).fit(vec)
        return k, [list(map(float, c)) for c in model.clusterCenters()]

    with ThreadPool(4) as pool:
        out = dict(pool.map(inheritable_thread_target(df.sparkSession)(start), ks))
    vec.unpersist()
    return out


def assign_nearest(df: DataFrame, cols: list[str], centers: list[list[float]], out: str = "cluster") -> DataFrame:
    """Nearest centre (Euclidean; ties to the lower index) and its squared distance."""
    return df.withColumn("_best", _nearest(cols, centers)).withColumn(out, F.col("_best.k")) \
        .withColumn("sq_distance", F.col("_best.d")).drop("_best")


def kmeans_fit(df: DataFrame, cols: list[str], k: int, seed: int = 42):
    """k-means|| start, then exact Lloyd iterations. Returns (assigned, centres, cost)."""
    fits = lloyd_many(df, cols, kmeans_starts(df, cols, [k], seed))
    centers, cost = fits[k]
    return assign_nearest(df, cols, centers), centers, cost


def elbow(costs: dict[int, float], ks: list[int], rule: str = "ratio") -> tuple[int, dict[int, float]]:
    """The best of ``ks`` and all their scores, from the cost of each k, that of 1 included.

    ``ratio``: smallest cost(k)/cost(k-1); ``drops``: largest ratio of
    successive cost drops, for which the cost of one k beyond ``ks`` is needed.
    """
    if rule == "drops":
        drops = {k: costs[k - 1] - costs[k] for k in costs if k - 1 in costs}
        scores = {k: (drops[k] / drops[k + 1] if drops.get(k + 1) else -math.inf) for k in ks if k in drops}
        return max(ks, key=lambda k: (scores.get(k, -math.inf), -k)), scores
    scores = {k: (costs[k] / costs[k - 1] if costs[k - 1] else math.inf) for k in ks}
    return min(ks, key=lambda k: (scores[k], k)), scores


def fit_each_k(df: DataFrame, cols: list[str], ks: list[int], seed: int = 42) -> tuple[dict, dict[int, float]]:
    """k-means for every k, refined together: ``{k: (centres, cost)}`` and the costs with that of k = 1."""
    moments = df.agg(*[F.var_pop(c).alias(c) for c in cols], F.count(F.lit(1)).alias("_n")).first()
    starts = kmeans_starts(df, cols, ks, seed)
    rows = stored(df.select(*cols).hint("rebalance"))  # as many tasks in each round as the size is worth
    fits = lloyd_many(rows, cols, starts)
    return fits, {1: sum((moments[c] or 0.0) for c in cols) * moments["_n"], **{k: fits[k][1] for k in ks}}


def choose_k_by_cost_ratio(df: DataFrame, cols: list[str], ks=range(2, 11), seed: int = 42,
                           rule: str = "ratio"):
    """Fit each k (all refined together) and pick the :func:`elbow`.

    Returns (best_k, assigned rows, centres, [(k, cost, score, chosen)]).
    """
    ks = list(ks)
    fits, costs = fit_each_k(df, cols, ks + [ks[-1] + 1] if rule == "drops" else ks, seed)
    best, scores = elbow(costs, ks, rule)
    centers = fits[best][0]
    table = [(k, float(costs[k]), float(scores[k]) if k in scores else None, k == best) for k in ks]
    return len(centers), assign_nearest(df, cols, centers), centers, table


def quality_of_each_k(df: DataFrame, cols: list[str], centers: dict[int, list[list[float]]]) -> dict[int, tuple[float, float]]:
    """Silhouette (squared Euclidean distances) and Davies-Bouldin score of several clusterings in two passes.

    A row's mean squared distance to a cluster follows from the cluster's size,
    mean and mean square, so no pairs of rows are needed and the silhouette is
    exact. It is 0 for a lone member.
    """
    blocks = _packed(df, cols)
    found, scores = [], {}
    for k, total in zip(centers, _cluster_totals(blocks, [np.array(c, dtype=float) for c in centers.values()])):
        size = total[:, -1]
        held = total / np.maximum(size, 1)[:, None]
        means, square, spread = held[:, :len(cols)], held[:, -4], held[:, -3]
        full = np.flatnonzero(size)
        ratios = [max(((spread[i] + spread[j]) / gap if (gap := math.dist(means[i], means[j])) else math.inf
                       for j in full if j != i), default=0.0) for i in full]
        scores[k] = float(sum(ratios) / len(ratios)) if ratios else math.nan
        found.append((np.array(centers[k], dtype=float), means, square, size))

    def silhouettes(x):
        length, totals = (x * x).sum(axis=0), [x.shape[1]]
        for own_centers, means, square, size in found:
            own, row = _distances(x, own_centers).argmin(axis=0), np.arange(x.shape[1])
            far = length - 2 * (means @ x) + square[:, None]
            a = far[own, row] * size[own] / np.maximum(size[own] - 1, 1)
            far[size == 0], far[own, row] = np.inf, np.inf
            b = far.min(axis=0)
            alone = (size[own] == 1) | (a == b)
            totals.append(np.where(alone, 0.0, (b - a) / np.where(alone, 1.0, np.maximum(a, b))).sum())
        return np.array(totals, dtype=float)

    rows, *sums = _sum_over(blocks, len(cols), silhouettes)
    blocks.unpersist()
    return {k: (float(total / rows), scores[k]) for k, total in zip(centers, sums)}


def confusion_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """tp/fp/tn/fn, accuracy, precision, recall, f1, specificity, npv (0 on empty denominators)."""
    y, p = F.col(label), F.col(prediction)
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                 F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = safe_ratio(tp, tp + fp, 0.0)
    recall = safe_ratio(tp, tp + fn, 0.0)
    return agg.select(
        "rows", "tp", "fp", "tn", "fn", safe_ratio(tp + tn, F.col("rows"), 0.0).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall, 0.0).alias("f1"),
        safe_ratio(tn, tn + fp, 0.0).alias("specificity"), safe_ratio(tn, tn + fn, 0.0).alias("npv"))


def roc_points(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score t (predict 1 when score >= t): counts, tpr, fpr, precision and AUC.

    Scores are counted per distinct value and the counts summed range by range,
    so there may be as many scores as rows. AUC counts ties as one half.
    """
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    out = running_totals(per, [F.col("threshold").desc()], ["pos", "neg"]).select(
        "threshold", "pos", "neg", F.col("upto_pos").alias("tp"), F.col("upto_neg").alias("fp"),
        (F.col("all_neg") - F.col("upto_neg")).alias("tn"), (F.col("all_pos") - F.col("upto_pos")).alias("fn"))
    # a positive wins against every negative below its score; tn counts those
    auc = F.lit(out.agg(F.try_divide(F.sum(F.col("pos") * (F.col("tn") + 0.5 * F.col("neg"))),
                                     F.sum("pos").cast("double") * F.sum("neg"))).first()[0]).cast("double")
    return out.select("threshold", "tp", "fp", "tn", "fn",
                      safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("tpr"),
                      safe_ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                      safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                      auc.alias("auc"))


def best_f1_threshold(df: DataFrame, label: str, prob: str, grid=None, min_recall: float | None = None,
                      default: float = 0.5) -> float:
    """Threshold with the best F1 of ``prob >= t``; lowest t wins ties.

    ``grid`` defaults to ten points from 0.1 to 0.9. With ``min_recall`` only
    thresholds reaching that recall qualify; ``default`` when none does.
    """
    grid = grid or [round(0.1 + i * (0.8 / 9), 10) for i in range(10)]
    y, p = F.col(label), F.col(prob)
    aggs = []
    for i, t in enumerate(grid):
        aggs += [F.count_if((y == 1) & (p >= t)).alias(f"tp{i}"), F.count_if((y == 0) & (p >= t)).alias(f"fp{i}"),
                 F.count_if((y == 1) & (p < t)).alias(f"fn{i}")]
    row = df.agg(*aggs).first()
    best, best_f1 = None, -1.0
    for i, t in enumerate(grid):
        tp, fp, fn = row[f"tp{i}"], row[f"fp{i}"], row[f"fn{i}"]
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        if min_recall is not None and rec < min_recall:
            continue
        if f1 > best_f1 + 1e-15:
            best, best_f1 = t, f1
    return default if best is None else float(best)


def binary_auc(df: DataFrame, label: str, score: str) -> float:
    """Rank AUC of a score (ties count one half)."""
    row = roc_points(df, label, score).select("auc").limit(1).first()
    return float(row[0]) if row and row[0] is not None else float("nan")


def upsample_copies(df: DataFrame, key: str, label: str) -> DataFrame:
    """Copies per row so both classes reach the majority count (extra copies by seeded hash order)."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return df.select(key, F.col(label).cast("int").alias("label"), F.lit(1).alias("copies"))
    (maj, big), (mino, small) = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    if big == small:
        return df.select(key, F.col(label).cast("int").alias("label"), F.lit(1).alias("copies"))
    base, extra = divmod(big, small)
    minority = df.filter(F.col(label) == mino).withColumn("_u", hash_unit(F.col(key).cast("string"), 7))
    ranked = global_rank(minority, ["_u", key], rank_col="_r")
    minority_out = ranked.select(key, F.col(label).cast("int").alias("label"),
                                 (F.lit(base) + F.when(F.col("_r") <= extra, 1).otherwise(0)).cast("int").alias("copies"))
    majority_out = df.filter(F.col(label) == maj).select(key, F.col(label).cast("int").alias("label"),
                                                          F.lit(1).alias("copies"))
    return majority_out.unionByName(minority_out)


def cluster_quality(assigned: DataFrame, cols: list[str], cluster: str = "cluster",
                    squared: bool = True) -> dict:
    """Silhouette (MLlib evaluator; squared or plain Euclidean), Davies-Bouldin and mean squared
    distance to the own centroid. Centroid statistics come from one aggregate; DB is computed
    on the k x k centroid table on the driver."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=cols, outputCol="_f").transform(assigned)
    sil = ClusteringEvaluator(featuresCol="_f", predictionCol=cluster,
                              distanceMeasure="squaredEuclidean" if squared else "cosine").evaluate(vec) \
        if squared else None
    cents = assigned.groupBy(cluster).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    centers = {r[cluster]: [r[c] for c in cols] for r in cents}
    dist = F.sqrt(sum((F.col(c) - F.col("_c" + c)) ** 2 for c in cols))
    cdf = assigned.sparkSession.createDataFrame([(k, *v) for k, v in centers.items()],
                                                [cluster] + ["_c" + c for c in cols])
    scat = {r[cluster]: (r["s"], r["m"]) for r in assigned.join(F.broadcast(cdf), cluster).groupBy(cluster).agg(
        F.avg(dist).alias("s"), F.avg(dist * dist).alias("m")).collect()}
    ks = sorted(centers)
    db = 0.0
    for i in ks:
        worst = 0.0
        for j in ks:
            if i == j:
                continue
            sep = math.dist(centers[i], centers[j])
            if sep > 0:
                worst = max(worst, (scat[i][0] + scat[j][0]) / sep)
        db += worst
    db = db / len(ks) if ks else float("nan")
    msd = sum(scat[k][1] for k in ks) / len(ks) if ks else float("nan")
    return {"silhouette": sil, "davies_bouldin": db, "mean_sq_distance": msd}


def cluster_profile(df: DataFrame, cluster: str, cols: list[str], label: str | None = None,
                    predicted: str | None = None) -> DataFrame:
    """Size, mean and sd per cluster; approval rate from the actual label, else the predicted one;
    means also rescaled 0-100 over the data's range."""
    aggs = [F.count(F.lit(1)).alias("size")]
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    if label:
        y = F.coalesce(F.col(label), F.col(predicted)) if predicted else F.col(label)
        aggs.append(F.avg(y).alias("approval_rate"))
    out = df.groupBy(cluster).agg(*aggs)
    bounds = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    for c in cols:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        scaled = F.lit(0.0) if lo is None or hi == lo else (F.col(f"{c}_mean") - F.lit(lo)) / F.lit(hi - lo) * 100
        out = out.withColumn(f"{c}_scaled", scaled)
    return out


def grade_classifier(recall: float, f1: float, auc: float) -> str:
    """good: recall > .85, F1 > .7, AUC > .8; acceptable: >= .7, .5, .6; else poor."""
    if recall > 0.85 and f1 > 0.7 and auc > 0.8:
        return "good"
    if recall >= 0.7 and f1 >= 0.5 and auc >= 0.6:
        return "acceptable"
    return "poor"


def grade_forecast(r2: float, smape: float) -> str:
    """good: R2 >= .8 and sMAPE < 20; acceptable: R2 >= .5 or sMAPE < 30; else poor."""
    if r2 >= 0.8 and smape < 20:
        return "good"
    if r2 >= 0.5 or smape < 30:
        return "acceptable"
    return "poor"


def select_features(rows: DataFrame, features: str, estimator, keep: int = 8) -> list[int]:
    """Positions in the vector column ``features`` that matter most to a tree ``estimator``.

    Recursive elimination: fit on what is left and drop the less important half,
    until ``keep`` remain. Ties keep the earlier position.
    """
    from pyspark.ml.feature import VectorSlicer
    first = rows.select(features).first()
    left = list(range(first[0].size)) if first else []
    while len(left) > keep:
        sliced = VectorSlicer(inputCol=features, outputCol="_left", indices=left).transform(rows)
        weight = estimator.copy({estimator.featuresCol: "_left"}).fit(sliced).featureImportances.toArray()
        best = sorted(range(len(left)), key=lambda i: (-weight[i], i))[:max(keep, len(left) // 2)]
        left = sorted(left[i] for i in best)
    return left


def tune_on_f1(rows: DataFrame, estimator, grid: dict[str, list], folds: int, fold: str, weight: str, parallelism: int = 4):
    """``estimator`` fitted on all ``rows`` with the settings of ``grid`` that have the best mean F1 of class 1.

    ``fold`` numbers the fold of each row. Rows of ``weight`` 0, such as
    synthetic ones, are trained on but don't count when a fold is judged.
    """
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    settings = ParamGridBuilder()
    for name, values in grid.items():
        settings.addGrid(estimator.getParam(name), values)
    judge = MulticlassClassificationEvaluator(labelCol=estimator.getLabelCol(), metricName="fMeasureByLabel",
                                              metricLabel=1.0, weightCol=weight)
    return CrossValidator(estimator=estimator, estimatorParamMaps=settings.build(), evaluator=judge, numFolds=folds,
                          foldCol=fold, parallelism=parallelism).fit(rows).bestModel
