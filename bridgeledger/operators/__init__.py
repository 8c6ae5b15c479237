"""DataFrame operators of the bridging-loan book, grouped by business area."""
