"""DataFrame-to-DataFrame transformations; none of them collects data rows."""
