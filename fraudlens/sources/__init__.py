"""Sources and sinks: the raw record topic and the stored tables."""
