"""Column expressions for times, distances, zones and message payloads."""
