"""DataFrame transformations: star schema table builders and reusable algorithms."""
