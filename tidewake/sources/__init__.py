"""Sources and sinks: Kafka topics, the schema registry, data lake directories, databases and CSV."""
