"""DataFrame-in, DataFrame-out operators: medallion, CDC, policies, audit, layout."""
