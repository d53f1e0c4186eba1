"""Query plans: the static report, the dashboard, batches of runs, whole refreshes."""
