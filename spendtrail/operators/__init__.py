"""DataFrame transformations: the customer log, its component metrics, and skew-resistant joins and ordering."""
