"""Tests of the operators for training corpora."""
