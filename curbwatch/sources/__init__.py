"""Sources and sinks: stored tables, JSON documents, partitioned outputs and feed replay."""
