"""DataFrame -> DataFrame steps of the ingest, trend and report jobs."""
