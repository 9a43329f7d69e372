"""Grid search by k-fold cross-validation.

The search space is a small table of (family, param, value) rows; its
Cartesian product per family gives the candidates.  Folds come from a stable
rule on a key (see :mod:`cellarml.functions.folds`), so a rerun on another
partitioning scores the same folds.  The label dictionary is fitted once on
all training rows before splitting, so a class missing from a fold's training
side keeps its index.

Each (candidate, fold) fit is an ordinary distributed MLlib fit; like MLlib's
``CrossValidator``, several fits are submitted concurrently from a thread
pool so that small fits keep the cluster busy.  The training table is
persisted once for the whole search and released at the end.

Candidates that differ only in their number of boosting rounds share one fit: the
longest is fitted, and its first rounds are scored as the shorter ones.  A search can keep
a ledger of its fold scores in a shared folder; started again, it fits only what
is missing there.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarml.operators import metrics, models
from cellarml.operators.labels import fit_labels

# Parameters a search table may set, in the order candidates are numbered.
PARAM_ORDER = ("max_depth", "max_iter", "num_trees", "step_size")
# A search table is configuration; refuse one that is clearly not.
MAX_GRID_ROWS = 10_000


# Columns of the rows that fold_scores returns.
SCORES = "candidate_id int, fold int, n_rows long, weighted_f1 double"


@dataclass(frozen=True, eq=False)
class Candidate:
    family: str
    candidate_id: int
    params: dict[str, float]


def expand_grid(search_grid: DataFrame) -> list[Candidate]:
    """All combinations of one value per distinct parameter of each family;
    repeated rows add nothing.  Candidates are numbered from 1 within a family
    in ascending order of max_depth, max_iter, num_trees, then step_size."""
    rows = search_grid.select("family", "param", "value").distinct().limit(MAX_GRID_ROWS + 1).collect()
    if len(rows) > MAX_GRID_ROWS:
        raise ValueError(f"search grid has more than {MAX_GRID_ROWS} rows")
    by_family: dict[str, dict[str, set[float]]] = {}
    for r in rows:
        by_family.setdefault(r["family"], {}).setdefault(r["param"], set()).add(float(r["value"]))
    return [c for family in sorted(by_family) for c in combine(family, by_family[family])]


def combine(family: str, params: Mapping[str, Iterable[float]]) -> list[Candidate]:
    """Every combination of the given parameter values, numbered as by
    :func:`expand_grid`."""
    names = sorted(params, key=lambda p: (PARAM_ORDER.index(p) if p in PARAM_ORDER else len(PARAM_ORDER), p))
    combos = sorted(itertools.product(*[sorted(set(params[n])) for n in names]))
    return [Candidate(family, i, dict(zip(names, combo))) for i, combo in enumerate(combos, start=1)]


def grid_table(spark: SparkSession, candidates: Sequence[Candidate]) -> DataFrame:
    rows = []
    for c in candidates:
        p = c.params
        rows.append(
            (
                c.family,
                c.candidate_id,
                *[int(p[n]) if n in p else None for n in ("max_depth", "max_iter", "num_trees")],
                float(p["step_size"]) if "step_size" in p else None,
            )
        )
    return spark.createDataFrame(
        rows, "family string, candidate_id int, max_depth int, max_iter int, num_trees int, step_size double"
    )


def shared_fits(family: str, candidates: Sequence[Candidate]) -> list[list[Candidate]]:
    """Candidates that one fit can serve, the one with most rounds last."""
    groups: dict[tuple, list[Candidate]] = {}
    for c in candidates:
        staged = family in ("boosted", models.BINARY_BOOSTED)
        key = tuple(sorted((k, v) for k, v in c.params.items() if not (staged and k == "max_iter")))
        groups.setdefault(key, []).append(c)
    return [sorted(g, key=lambda c: _rounds(family, c)) for g in groups.values()]


def _rounds(family: str, candidate: Candidate) -> int:
    return int(candidate.params.get("max_iter", models.DEFAULT_PARAMS[family].get("max_iter", 0)))


LEDGER = "params string, fold int, n_rows long, weighted_f1 double"


def _ledger_key(family: str, candidate: Candidate) -> str:
    return json.dumps([family, sorted(candidate.params.items())])


def _finished(spark: SparkSession, ledger: str) -> dict[tuple[str, int], tuple[int, float]]:
    """Scores kept in the ledger; it is begun if it does not exist."""
    spark.createDataFrame([], LEDGER).write.mode("ignore").json(f"{ledger}/begun")
    rows = spark.read.schema(LEDGER).json(f"{ledger}/*").collect()
    return {(r["params"], r["fold"]): (r["n_rows"], r["weighted_f1"]) for r in rows}


def fold_scores(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    family: str,
    candidates: Sequence[Candidate],
    fold_col: str,
    n_folds: int,
    parallelism: int = 4,
    inner_parallelism: int | None = None,
    ledger: str | None = None,
) -> list[tuple[int, int, int, float]]:
    """(candidate_id, fold, n_rows, weighted_f1) for every candidate and fold:
    fit on the other folds, score the fold.

    ``parallelism`` fits run side by side, each fitting up to
    ``inner_parallelism`` one-vs-rest classes at once.  Every running fit
    caches its own copy of the training rows, so raise ``parallelism`` for small
    tables only.  ``ledger`` names a folder for finished scores of this table, label and
    these folds, which a later call with the same folder does not fit again."""
    spark = rows.sparkSession
    known = _finished(spark, ledger) if ledger else {}
    table = rows.select(label, fold_col, *features)
    fold_sizes = {r[0]: int(r[1]) for r in table.groupBy(fold_col).count().collect()}
    table = models.arrange(table, sum(fold_sizes.values()), least=1).persist()
    try:
        labels = fit_labels(table, label)

        def run(task):
            group, fold = task
            found = {c: known[key] for c in group if (key := (_ledger_key(family, c), fold)) in known}
            if missing := [c for c in group if c not in found]:
                model = models.train(
                    table.where(F.col(fold_col) != fold),
                    label,
                    features,
                    family,
                    missing[-1].params,
                    labels=labels,
                    parallelism=inner_parallelism,
                    arranged=True,
                )
                for c in missing:
                    rounds = _rounds(family, c) if c is not missing[-1] else None
                    scored = models.score(model, table.where(F.col(fold_col) == fold), prediction="__cv_predicted", rounds=rounds)
                    found[c] = fold_sizes[fold], metrics.weighted_f1_value(scored, label, "__cv_predicted")
                if ledger:
                    kept = [(_ledger_key(family, c), fold, *found[c]) for c in missing]
                    spark.createDataFrame(kept, LEDGER).coalesce(1).write.json(f"{ledger}/{uuid.uuid4().hex}")
            return [(c.candidate_id, fold, *found[c]) for c in group]

        tasks = [(g, f) for g in shared_fits(family, candidates) for f in range(n_folds) if fold_sizes.get(f, 0) > 0]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return sorted(score for scores in pool.map(run, tasks) for score in scores)
    finally:
        table.unpersist()


def summarise(spark: SparkSession, scores: DataFrame, grid: DataFrame) -> DataFrame:
    """Per candidate: plain mean and population standard deviation of its
    fold scores, and a rank (1 = best mean; ties go to the lower
    candidate_id, as the first maximum wins)."""
    summary = scores.groupBy("candidate_id").agg(
        F.avg("weighted_f1").alias("mean_f1"),
        F.coalesce(F.stddev_pop("weighted_f1"), F.lit(0.0)).alias("std_f1"),
    )
    # One row per candidate: the ranking window sees the grid size only.
    order = Window.orderBy(F.col("mean_f1").desc(), F.col("candidate_id"))
    ranked = summary.withColumn("rank", F.row_number().over(order).cast("int"))
    return grid.join(ranked, "candidate_id").select(
        "candidate_id", "max_depth", "max_iter", "num_trees", "step_size", "mean_f1", "std_f1", "rank"
    )


def tune(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    candidates: Sequence[Candidate],
    fold_col: str,
    n_folds: int,
    model_dir: str,
    parallelism: int = 4,
    ledger: str | None = None,
) -> DataFrame:
    """Cross-validate the candidates (all of one family) on any labelled table,
    refit the best on all rows and save it, replacing any model at ``model_dir``.
    Returns the summary of :func:`summarise`.  With a ``ledger``, a search that was
    stopped goes on where it was (see :func:`fold_scores`)."""
    spark = rows.sparkSession
    family = candidates[0].family
    scores = fold_scores(rows, label, features, family, candidates, fold_col, n_folds, parallelism, ledger=ledger)
    summary = summarise(spark, spark.createDataFrame(scores, SCORES), grid_table(spark, candidates))
    ranked = sorted(summary.collect(), key=lambda r: r["rank"])
    best = next(c for c in candidates if c.candidate_id == ranked[0]["candidate_id"])
    models.save_model(models.train(rows, label, features, family, best.params), model_dir, overwrite=True)
    return spark.createDataFrame(ranked, summary.schema)
