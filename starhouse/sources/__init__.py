"""Sources and sinks: bronze schemas, extraction, landing, loading and rates."""
