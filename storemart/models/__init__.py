"""Star schema models by layer: staging, facts and dimensions, daily metrics and published views."""
