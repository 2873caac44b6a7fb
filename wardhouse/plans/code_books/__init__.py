"""Jobs that parse local editions of the DRG code book, diff them against the master and merge them."""
