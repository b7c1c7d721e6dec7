"""Sources and sinks: table reads, landing files, lookup CSV, manual rows, publishing."""
