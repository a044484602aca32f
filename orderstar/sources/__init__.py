"""Sources and sinks: table folders, CSV, JDBC and raw-layer snapshots."""
