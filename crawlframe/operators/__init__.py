"""Index build steps, implemented as lazy DataFrame transformations."""
