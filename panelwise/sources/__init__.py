"""Source tables with declared schemas, and sinks for stored results."""
