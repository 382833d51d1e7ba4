"""DataFrame-to-DataFrame building blocks: de-duplication, unnesting, merge,
cursors, scaling, clustering, least squares and forecasting."""
