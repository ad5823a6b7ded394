"""DataFrame -> DataFrame steps of the harvest."""
