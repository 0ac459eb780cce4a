"""Sales pipelines: leads, the resulting orders and credit notes."""
