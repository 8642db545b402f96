"""Generic DataFrame transformations for any change log."""
