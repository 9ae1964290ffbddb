"""DataFrame-to-DataFrame operators: classification, unnesting, paging, merging and reports."""
