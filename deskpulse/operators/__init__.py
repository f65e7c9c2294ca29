"""DataFrame-in, DataFrame-out operators over the helpdesk tables."""
