"""Sources and sinks: tables, topics, files, databases and external stores."""
