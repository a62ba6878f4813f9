"""Jobs that fit models to the telemetry: trends, baselines, predictions and root cause analysis."""
