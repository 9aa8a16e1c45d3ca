"""Data sources and sinks: input tables, stored tables, reports, databases and clients."""
