"""Sources and sinks: declared raw schemas, raw readers, lookups, catalog publishing."""
