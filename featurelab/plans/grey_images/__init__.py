"""Preprocessing, classifier training and model comparison for greyscale images of digits and clothing."""
