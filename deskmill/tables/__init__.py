"""Storage layer: published tables and scratch data in the cluster's shared folder."""
