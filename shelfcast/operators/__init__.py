"""DataFrame-to-DataFrame transformations. Jobs that write their results are in `shelfcast.plans`."""
