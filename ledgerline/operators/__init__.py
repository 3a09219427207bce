"""DataFrame-to-DataFrame operators of the change-data-capture warehouse."""
