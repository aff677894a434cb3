"""Lake tables, one per landed file name. The first file creates a table; later ones merge in."""
