"""DataFrame-to-DataFrame operators of the log pipeline and its reports."""
