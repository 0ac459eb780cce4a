"""CRM case and log ingestion, and tracking of case ownership and its duration."""
