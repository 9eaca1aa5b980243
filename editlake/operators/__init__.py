"""DataFrame transformations: pipeline stages from feed to dashboard, and reusable operators that handle data skew."""
