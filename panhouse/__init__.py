"""Spark jobs and analytics for the telemetry of a sugar mill's vacuum pans.

functions   column expressions: timestamps, shifts, frame fields, file names, CSV fields
operators   DataFrame-to-DataFrame transforms, shared by batch and streaming
sources     stored tables, bookmarks, text objects, databases and scratch space
plans       restartable batch jobs, from controller frames to the lake's gold layer
streaming   streaming versions of the plant-side jobs and control-room views
analytics   reports on KPIs, energy, data quality, alarms and batches
models      fitted models: soft sensor, forecasts, baselines, anomalies
"""

__version__ = "0.1.0"
