"""Reports implemented as DataFrame transformations. They do not read or write tables of their own."""
