"""Reports on KPIs, energy, data quality, signals, alarms, batches and collector logs."""
