"""Data sources and sinks: folders, catalogs, remote databases and stores."""
