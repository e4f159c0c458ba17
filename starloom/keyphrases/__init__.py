"""Unsupervised keyphrase extraction from review texts."""
