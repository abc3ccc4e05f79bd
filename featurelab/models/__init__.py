"""Model training, persistence and scoring. Rows stay on the executors; only parameters and scores are collected."""
