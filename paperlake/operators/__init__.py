"""DataFrame -> DataFrame transformations of the paper pipeline."""
