"""DataFrame operators of the catalog, watch-next, search and reporting jobs."""
