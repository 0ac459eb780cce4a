"""Predictive models: repeat contact risk, detractor risk and contact volume forecasts for staffing."""
