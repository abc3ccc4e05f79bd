"""Experiments on network depth, dropout and decision regions using labelled 2D points."""
