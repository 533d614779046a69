"""DataFrame -> DataFrame steps of the fraud pipeline and its reports."""
