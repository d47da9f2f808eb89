"""Sources and sinks: incident tables, raw export lines, keyed count lines, report writers."""
