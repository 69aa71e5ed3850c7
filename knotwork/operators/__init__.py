"""DataFrame-to-DataFrame transformations. Operators take no paths and publish no output."""
