"""DataFrame-to-DataFrame operators of the Silver, Gold, warehouse and reporting steps."""
