"""Ready-to-run jobs: each reads the input tables from a folder and
returns the result DataFrame of one revenue, audit or report table."""
