"""DataFrame -> DataFrame operators for keyed event tables."""
