"""cellarml: multiclass classification of tabular data on Spark.

The most used entry points are re-exported here; see the sub-packages for
the jobs and reports built on them.
"""

from cellarml.operators.labels import encode_labels, fit_labels, label_dictionary
from cellarml.operators.metrics import confusion_counts, per_class_metrics, weighted_f1
from cellarml.operators.models import describe, load_model, save_model, score, train

__all__ = [
    "confusion_counts",
    "describe",
    "encode_labels",
    "fit_labels",
    "label_dictionary",
    "load_model",
    "per_class_metrics",
    "save_model",
    "score",
    "train",
    "weighted_f1",
]
