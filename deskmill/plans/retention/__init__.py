"""Retention data mart: lines at risk of churn, retention cases and case handling metrics."""
