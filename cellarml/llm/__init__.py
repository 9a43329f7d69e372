"""Operators that prepare text corpora and vector tables for training language models."""
