"""Reports and table mutations as DataFrame-to-DataFrame functions."""
