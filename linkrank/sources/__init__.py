"""Sources and sinks: table readers, adjacency text, rank tuples and graph generators."""
