"""Exploratory analysis, feature engineering and survival prediction for the passenger dataset."""
