"""Sources and sinks: the panel's input tables, CSV files, mappings and published outputs."""
