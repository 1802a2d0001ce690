"""Models fitted to enriched calls: scores, forecasts, agent effects, segments and anomalies."""
