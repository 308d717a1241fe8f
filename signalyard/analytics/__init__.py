"""Reports and models over the messages, catalog and lake, implemented as DataFrame functions."""
