"""History, schedules and concurrency of the reporting service's dataset refreshes."""
