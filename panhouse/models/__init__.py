"""Models that are trained on the telemetry, saved, and used to score later readings."""
