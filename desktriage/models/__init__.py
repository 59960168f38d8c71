"""Classifiers and ensembles, implemented as ``pyspark.ml`` estimators with string labels and persistable models."""

from desktriage.models.base import Classifier, ClassifierModel, load_model
from desktriage.models.knn import KnnClassifier
from desktriage.models.logistic import LogisticClassifier
from desktriage.models.svm import KernelSvmClassifier
from desktriage.models.trees import ForestClassifier, TreeClassifier
from desktriage.models.voting import VotingClassifier, VotingModel

__all__ = [
    "Classifier",
    "ClassifierModel",
    "ForestClassifier",
    "KernelSvmClassifier",
    "KnnClassifier",
    "LogisticClassifier",
    "TreeClassifier",
    "VotingClassifier",
    "VotingModel",
    "load_model",
]
