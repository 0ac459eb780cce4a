"""SLA targets, business-hours deadlines and compliance for cases."""
