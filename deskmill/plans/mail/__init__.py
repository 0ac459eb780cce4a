"""Agent mail pipeline, from coordinator workbooks through the bronze and silver layers to a star schema."""
