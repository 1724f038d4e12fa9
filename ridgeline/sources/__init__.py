"""Raw table readers, the CSV extract parser, catalog writes and the load audit."""
