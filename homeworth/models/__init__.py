"""Learners, fitted models and hyperparameter search."""
