"""Sources and sinks: landing tables, the warehouse store, JSON, archive and JDBC I/O."""
