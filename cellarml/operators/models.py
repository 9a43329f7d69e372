"""Train, save, load and apply classifiers built from stock MLlib stages.

A trained model is a ``PipelineModel`` whose stages are, in order:

1. ``StringIndexerModel`` -- the label dictionary and the label column name,
   carried so a loaded model knows both (unseen or missing labels never fail
   scoring);
2. ``SQLTransformer`` -- binds the features by name, reads them as double and
   flags rows with a null or NaN feature;
3. ``VectorAssembler`` -- packs the features in training order;
4. the fitted classifier: logistic regression, random forest, or one-vs-rest
   boosted trees;
5. ``IndexToString`` -- maps the predicted index back to the class value;
6. ``SQLTransformer`` -- casts it to the label's type, null for invalid rows.

Because every stage is stock MLlib, the model saves and loads with MLlib's own
writer, and the dictionary and feature order travel with it: scoring never
refits the dictionary and never depends on the input's column order or types.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarml.functions.columns import all_present, col_of
from cellarml.operators.boosting import fit_one_vs_rest
from cellarml.operators.labels import class_sizes, label_indexer

FAMILIES = ("logistic", "forest", "boosted")
# A single boosted-tree model for two-class labels (no one-vs-rest wrapper).
BINARY_BOOSTED = "boosted_binary"

# Parameter values of the three fixed-parameter trainers: logistic regression
# with at most 20 iterations and no regularisation; a 100-tree forest of depth
# 5; one-vs-rest boosted trees of depth 5, 20 rounds and step 0.1.  Tree
# learners use seed 42.
DEFAULT_PARAMS: dict[str, dict[str, float]] = {
    "logistic": {"max_iter": 20},
    "forest": {"num_trees": 100, "max_depth": 5},
    "boosted": {"max_depth": 5, "max_iter": 20, "step_size": 0.1},
    BINARY_BOOSTED: {"max_depth": 5, "max_iter": 20, "step_size": 0.1},
}
SEED = 42

FEATURE_PREFIX = "__feature__"
LABEL_INDEX = "__label"
VECTOR = "__features"
PREDICTION_INDEX = "__prediction"
RAW = "__raw"
PROBABILITY = "__probability"
PREDICTED_TEXT = "__predicted_text"
PREDICTED = "__predicted"
VALID = "__valid"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _feature_col(name: str) -> str:
    """Internal vector-input name of a feature.  The name is hex-encoded so
    that dots, spaces or quotes in it can never be read as nested fields;
    the saved assembler's inputs therefore record the features in order."""
    return FEATURE_PREFIX + name.encode("utf-8").hex()


def _feature_name(col: str) -> str:
    return bytes.fromhex(col[len(FEATURE_PREFIX):]).decode("utf-8")


def make_classifier(family: str, params: Mapping[str, float] | None = None, parallelism: int = 4):
    """An unfitted MLlib estimator for a family, reading internal columns."""
    if family not in DEFAULT_PARAMS:
        raise ValueError(f"unknown model family {family!r}; expected one of {FAMILIES}")
    p = {**DEFAULT_PARAMS[family], **(params or {})}
    common = dict(featuresCol=VECTOR, labelCol=LABEL_INDEX, predictionCol=PREDICTION_INDEX, rawPredictionCol=RAW)
    if family == "logistic":
        return LogisticRegression(
            maxIter=int(p["max_iter"]),
            regParam=0.0,
            elasticNetParam=0.0,
            family="multinomial",
            fitIntercept=True,
            standardization=True,
            probabilityCol=PROBABILITY,
            **common,
        )
    if family == "forest":
        return RandomForestClassifier(
            numTrees=int(p["num_trees"]),
            maxDepth=int(p["max_depth"]),
            impurity="gini",
            featureSubsetStrategy="auto",
            bootstrap=True,
            seed=SEED,
            probabilityCol=PROBABILITY,
            **common,
        )
    if family == BINARY_BOOSTED:
        return GBTClassifier(
            maxDepth=int(p["max_depth"]),
            maxIter=int(p["max_iter"]),
            stepSize=float(p["step_size"]),
            lossType="logistic",
            seed=SEED,
            featuresCol=VECTOR,
            labelCol=LABEL_INDEX,
            predictionCol=PREDICTION_INDEX,
        ).setRawPredictionCol(RAW).setProbabilityCol(PROBABILITY)
    # Otherwise "boosted": one binary model per class versus the rest.
    gbt = GBTClassifier(
        maxDepth=int(p["max_depth"]),
        maxIter=int(p["max_iter"]),
        stepSize=float(p["step_size"]),
        lossType="logistic",
        seed=SEED,
        featuresCol=VECTOR,
        labelCol=LABEL_INDEX,
        predictionCol="__binary_prediction",
    )
    # The binary models must write their raw scores where one-vs-rest
    # reads them, and keep their other outputs off the caller's names.
    gbt.setRawPredictionCol(RAW).setProbabilityCol("__binary_probability")
    return OneVsRest(classifier=gbt, parallelism=parallelism, **common)


def _prepare_stage(features: Sequence[str]) -> SQLTransformer:
    valid = " AND ".join(
        f"NOT ({_sql_name(f)} IS NULL OR isnan(CAST({_sql_name(f)} AS DOUBLE)))" for f in features
    )
    cols = ", ".join(
        f"CASE WHEN {VALID} THEN CAST({_sql_name(f)} AS DOUBLE) ELSE 0.0 END AS {_feature_col(f)}"
        for f in features
    )
    # The validity flag is computed first so the feature casts can refer to it.
    return SQLTransformer(statement=f"SELECT *, {cols} FROM (SELECT *, ({valid}) AS {VALID} FROM __THIS__)")


def _finish_stage(label_type: str) -> SQLTransformer:
    return SQLTransformer(
        statement=(
            f"SELECT *, CASE WHEN {VALID} THEN CAST({PREDICTED_TEXT} AS {label_type}) END AS {PREDICTED} "
            "FROM __THIS__"
        )
    )


ROWS_PER_PARTITION = 500_000
# So many one-vs-rest classes share each pass over the rows; every row keeps a margin for each.
CLASSES_AT_ONCE = 16


def arrange(rows: DataFrame, n_rows: int, least: int = 8) -> DataFrame:
    """Deal `rows` into partitions that depend on their values only, sorted within.

    Tree learners draw samples by partition and position, so a fit would otherwise change
    with the files or the cluster its rows come from.  Equal rows are counted before
    they move and then dealt in lots, so that many copies of one row are spread too.
    ``n_rows`` is the table's size; it gets ``least`` partitions at least."""
    columns = [col_of(c) for c in rows.columns]
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))).alias("__copy")
    each = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies")).select(*columns, copies)
    lot = F.floor(F.col("__copy") / 1_000)
    partitions = max(least, -(-n_rows // ROWS_PER_PARTITION))
    return each.repartition(partitions, *columns, lot).sortWithinPartitions(*columns).select(*columns)


def train(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    family: str,
    params: Mapping[str, float] | None = None,
    labels: list[str] | None = None,
    parallelism: int | None = None,
    arranged: bool = False,
    on_invalid: str = "error",
) -> PipelineModel:
    """Fit one model.

    A training row is invalid when its label is null (or outside a given
    dictionary) or a feature is null or NaN.  ``on_invalid='error'`` (the
    default) fails the fit on such a row; ``'skip'`` leaves it out.  Both
    checks happen inside the fit's own first pass, at no extra cost.

    ``labels`` is the dictionary as text in index order; it is learned from
    ``df`` when not given.  ``parallelism`` is how many one-vs-rest classes
    are fitted at once, in the same passes over the rows.
    The same rows give the same model however they are partitioned: for tree learners they
    are brought into the order of :func:`arrange` first, unless they are ``arranged`` already;
    logistic regression is the same up to rounding.
    """
    features = list(features)
    n_rows = 0
    if labels is None:
        sizes = class_sizes(df, label)
        labels, n_rows = list(sizes), sum(sizes.values())
    elif family != "logistic" and not arranged:
        n_rows = df.count()
    if parallelism is None:
        parallelism = CLASSES_AT_ONCE
    if on_invalid not in ("error", "skip"):
        raise ValueError("on_invalid must be 'error' or 'skip'")
    label_type = df.schema[label].dataType.simpleString()
    indexer = label_indexer(labels, label, LABEL_INDEX, on_invalid=on_invalid)
    feature_cols = [_feature_col(f) for f in features]
    rows = df.select(col_of(label), *[col_of(f).cast("double").alias(c) for f, c in zip(features, feature_cols)])
    # Logistic regression draws no samples: it sums over all rows, whatever their order.
    if not arranged and family != "logistic":
        rows = arrange(rows, n_rows)
    fit_assembler = VectorAssembler(inputCols=feature_cols, outputCol=VECTOR, handleInvalid=on_invalid)
    table = fit_assembler.transform(indexer.transform(rows))
    table = table.select(VECTOR, LABEL_INDEX)
    classifier = make_classifier(family, params, parallelism)
    if isinstance(classifier, OneVsRest):
        binary = fit_one_vs_rest(table, classifier.getClassifier(), LABEL_INDEX, len(labels), parallelism)
        classifier = classifier._copyValues(OneVsRestModel(models=binary))
    else:
        classifier = classifier.fit(table)
    # Scoring keeps every row: invalid features become zeros in the vector
    # and the prediction is nulled afterwards.
    prepare = _prepare_stage(features)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol=VECTOR, handleInvalid="keep")
    decoder = IndexToString(inputCol=PREDICTION_INDEX, outputCol=PREDICTED_TEXT, labels=labels)
    label_stage = label_indexer(labels, label, LABEL_INDEX, on_invalid="keep")
    return PipelineModel(
        stages=[label_stage, prepare, assembler, classifier, decoder, _finish_stage(label_type)]
    )


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> str:
    """Save with MLlib's writer; ``overwrite`` replaces any model at the path."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a model of any family saved by :func:`save_model`."""
    model = PipelineModel.load(path)
    classifier = model.stages[3]
    if isinstance(classifier, OneVsRestModel):
        # The one-vs-rest reader restores default output names; put back the
        # internal ones the binary models and later stages use.
        classifier.setRawPredictionCol(RAW).setPredictionCol(PREDICTION_INDEX)
        classifier.setFeaturesCol(VECTOR)
    return model


@dataclass(frozen=True)
class ModelInfo:
    family: str
    label: str
    labels: list[str]
    features: list[str]


def describe(model: PipelineModel) -> ModelInfo:
    indexer, _prepare, assembler, classifier = model.stages[:4]
    if isinstance(classifier, LogisticRegressionModel):
        family = "logistic"
    elif isinstance(classifier, RandomForestClassificationModel):
        family = "forest"
    elif isinstance(classifier, OneVsRestModel):
        family = "boosted"
    elif isinstance(classifier, GBTClassificationModel):
        family = BINARY_BOOSTED
    else:
        raise ValueError(f"unsupported classifier stage {type(classifier).__name__}")
    assert isinstance(indexer, StringIndexerModel)
    features = [_feature_name(c) for c in assembler.getInputCols()]
    return ModelInfo(family, indexer.getInputCol(), list(indexer.labels), features)


def classifier_stage(model: PipelineModel):
    return model.stages[3]


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """A boosted model as it was after its first ``rounds`` rounds, which is what a fit of so
    many rounds gives."""
    if rounds >= model.getNumTrees:
        return model
    context = SparkContext.getOrCreate()
    trees = context._gateway.new_array(context._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model._java_obj.trees(), model.treeWeights[:rounds], strict=False)):
        trees[i], weights[i] = tree, float(weight)
    shorter = context._jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, trees, weights)
    return GBTClassificationModel(shorter).setFeaturesCol(model.getFeaturesCol())


def _one_vs_rest(binary: Sequence[GBTClassificationModel], df: DataFrame) -> DataFrame:
    """Append every class's margin and the class with the largest, the first of equal ones.
    These are plain columns: unlike MLlib's one-vs-rest scorer they cache nothing, and
    so they work on streams too."""
    names = [f"__margin_{i}" for i in range(len(binary))]
    for name, model in zip(names, binary, strict=True):
        own = model.copy().setRawPredictionCol(name).setPredictionCol("").setProbabilityCol("")
        df = own.transform(df)
    margins = F.array(*[vector_to_array(F.col(n))[1] for n in names])
    best = F.array_position("__margins", F.array_max("__margins")) - 1
    found = df.withColumn("__margins", margins).withColumn(PREDICTION_INDEX, best.cast("double"))
    return found.withColumn(RAW, array_to_vector("__margins")).drop("__margins", *names)


def _apply(model: PipelineModel, df: DataFrame, rounds: int | None) -> DataFrame:
    *before, classifier, decoder, finish = model.stages
    for stage in before:
        df = stage.transform(df)
    shorten = lambda m: first_rounds(m, rounds) if rounds else m
    if isinstance(classifier, OneVsRestModel):
        df = _one_vs_rest([shorten(m) for m in classifier.models], df)
    elif rounds:
        shorter = shorten(classifier).copy().setRawPredictionCol(RAW).setProbabilityCol(PROBABILITY)
        df = shorter.setPredictionCol(PREDICTION_INDEX).transform(df)
    else:
        df = classifier.transform(df)
    return finish.transform(decoder.transform(df))


def score(
    model: PipelineModel,
    df: DataFrame,
    prediction: str | None = None,
    valid: str | None = None,
    scores: str | None = None,
    rounds: int | None = None,
) -> DataFrame:
    """Append the predicted class value (original type, null when a feature
    is null or NaN) to every input row; no row is dropped or duplicated.

    ``valid`` names an optional flag column for rows with all features
    present; ``scores`` names an optional array column with the classifier's
    per-class scores (probabilities for logistic and forest, raw one-vs-rest
    margins for boosted), indexed by dictionary index.  ``rounds`` scores with
    the first boosting rounds only.
    """
    info = describe(model)
    prediction = prediction or f"predicted_{info.label}"
    if rounds and not info.family.startswith("boosted"):
        raise ValueError("only boosted models have rounds")
    out = _apply(model, df, rounds)
    keep = [col_of(c) for c in df.columns]
    extra = [F.col(PREDICTED).alias(prediction)]
    if valid:
        extra.append(F.col(VALID).alias(valid))
    if scores:
        source = RAW if info.family == "boosted" else PROBABILITY
        extra.append(vector_to_array(F.col(source)).alias(scores))
    return out.select(*keep, *extra)


def valid_rows(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    """Rows with every feature present and, if given, the label set."""
    cond = all_present(features)
    if label:
        cond = cond & col_of(label).isNotNull()
    return df.where(cond)
