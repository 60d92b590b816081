"""Sources and sinks: delimited files and catalog tables."""
