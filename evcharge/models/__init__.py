"""Model fits: MLlib estimators for pooled models, grouped Pandas fits for per-series models."""
